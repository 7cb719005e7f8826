"""Missing-value profile, lifetime ranks, box-plot statistics and outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenure.operators.scan import grouped_scan


def null_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """NULL count per column and the table's row count, one row per column, in one pass."""
    wide = df.agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.count_if(F.col(c).isNull()).alias(f"n_{i}") for i, c in enumerate(columns)],
    )
    stack = ", ".join(f"'{c}', n_{i}" for i, c in enumerate(columns))
    return wide.selectExpr(f"stack({len(columns)}, {stack}) as (feature, null_count)", "row_count").select(
        "feature", F.col("null_count").cast("long"), F.col("row_count").cast("long")
    )


def global_position(df: DataFrame, order_cols: list[str], name: str = "position") -> DataFrame:
    """1-based position of every row in the order of ``order_cols`` (ascending, NULLs first).

    A distributed prefix count, so the order is never funnelled through one task.
    """
    return grouped_scan(df.withColumn("_one", F.lit(1).cast("long")), [], order_cols, sums={name: "_one"}).drop("_one")


def lifetime_rank(profile: DataFrame) -> DataFrame:
    """Rank by lifetime, longest first, NULL lifetimes first, ties by restaurant id."""
    keyed = profile.select(
        "restaurant_id", "survival_days", (-F.col("survival_days")).alias("_neg_days")
    )
    ranked = global_position(keyed, ["_neg_days", "restaurant_id"], "lifetime_rank")
    return ranked.select("restaurant_id", "survival_days", "lifetime_rank")


def exact_quantiles(values: DataFrame, col: str, probabilities: list[float]) -> dict[float, float]:
    """Linear-interpolation quantiles at position p(n-1), exact, from a distributed rank.

    Equal values are counted first. Only the (at most two per quantile) values at the
    interpolation points are brought back.
    """
    n = values.count()
    if n == 0:
        return {p: None for p in probabilities}
    wanted = set()
    for p in probabilities:
        pos = p * (n - 1)
        wanted.add(int(pos // 1))
        wanted.add(int(min(n - 1, -(-pos // 1))))
    counts = values.groupBy(F.col(col).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    ranked = grouped_scan(counts, [], ["_v"], sums={"_end": "_n"})
    at = F.explode(F.array(*[F.lit(w).cast("long") for w in sorted(wanted)])).alias("_at")
    held = ranked.select("_v", "_n", "_end", at).where((F.col("_at") < F.col("_end")) & (F.col("_at") >= F.col("_end") - F.col("_n")))
    picked = {r["_at"]: r["_v"] for r in held.collect()}
    out = {}
    for p in probabilities:
        pos = p * (n - 1)
        lo, hi = int(pos // 1), int(min(n - 1, -(-pos // 1)))
        frac = pos - lo
        out[p] = picked[lo] + frac * (picked[hi] - picked[lo])
    return out


def box_stats(values: DataFrame, col: str, approximate: bool = False, accuracy: int = 10_000) -> dict:
    """Row count, quartiles, IQR, 1.5-IQR fences and mean of one column.

    Exact quartiles come from a distributed rank; ``approximate`` uses Spark's
    quantile sketch (rank error at most ``1/accuracy`` of the rows), which needs
    one pass and no sort.
    """
    stats = values.agg(F.count(F.lit(1)).alias("row_count"), F.avg(col).alias("mean")).first()
    if approximate:
        q = values.agg(F.percentile_approx(col, [0.25, 0.5, 0.75], accuracy).alias("q")).first()["q"] or [None] * 3
        q1, med, q3 = (float(v) if v is not None else None for v in q)
    else:
        exact = exact_quantiles(values, col, [0.25, 0.5, 0.75])
        q1, med, q3 = exact[0.25], exact[0.5], exact[0.75]
    iqr = None if q1 is None else q3 - q1
    return {
        "row_count": int(stats["row_count"]),
        "q1": q1,
        "median": med,
        "q3": q3,
        "iqr": iqr,
        "lower_fence": None if iqr is None else q1 - 1.5 * iqr,
        "upper_fence": None if iqr is None else q3 + 1.5 * iqr,
        "mean": stats["mean"],
    }


BOX_SCHEMA = (
    "row_count bigint, q1 double, median double, q3 double, iqr double, "
    "lower_fence double, upper_fence double, mean double"
)


def box_summary(values: DataFrame, col: str, approximate: bool = False, accuracy: int = 10_000) -> DataFrame:
    """``box_stats`` as a one-row DataFrame."""
    stats = box_stats(values, col, approximate, accuracy)
    return values.sparkSession.createDataFrame([stats], BOX_SCHEMA)


def lifetimes_for_box(features: DataFrame) -> DataFrame:
    """Lifetimes of every feature-table row with NULL counted as 0, as the box plot draws them."""
    return features.select(F.coalesce(F.col("survival_days"), F.lit(0.0)).alias("survival_days"))


def iqr_outliers(features: DataFrame, lower_fence: float, upper_fence: float) -> DataFrame:
    """Rows whose own lifetime lies strictly outside the fences; a NULL lifetime never does."""
    days = F.col("survival_days")
    side = F.when(days < F.lit(lower_fence), "low").when(days > F.lit(upper_fence), "high")
    return features.where(days.isNotNull()).select(
        "restaurant_id", "fantasy_name", "survival_days", "is_deleted", side.alias("side")
    ).where(F.col("side").isNotNull())


def outlier_summary(outliers: DataFrame) -> DataFrame:
    return outliers.agg(
        F.count(F.lit(1)).alias("outlier_count"),
        F.avg("survival_days").alias("mean_days"),
        (F.avg("survival_days") / 365.0).alias("mean_years"),
    )
