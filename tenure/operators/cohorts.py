"""The compared cohorts of restaurants and their membership.

Four comparisons of side A against side B: club members; marketplace integration;
club members that belong to a chain against restaurants with neither; and, among
delivery-only kitchens, marketplace integration. Sides of different comparisons
overlap, so membership is an exploded array of labels rather than one column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenure.operators.prepare import survival_target

# (comparison, side, condition) of the four compared cohort pairs.
def _cohort_conditions() -> list[tuple[str, str, Column]]:
    club, ifood = F.col("has_club"), F.col("has_ifood")
    multi, delivery = F.col("is_multistore_related"), F.col("only_delivery")
    return [
        ("club", "A", club == 1),
        ("club", "B", club == 0),
        ("ifood", "A", ifood == 1),
        ("ifood", "B", ifood == 0),
        ("club_multistore", "A", (club == 1) & (multi == 1)),
        ("club_multistore", "B", (club == 0) & (multi == 0)),
        ("delivery_ifood", "A", (delivery == 1) & (ifood == 1)),
        ("delivery_ifood", "B", (delivery == 1) & (ifood == 0)),
    ]


def cohort_labels() -> list[tuple[str, str]]:
    return [(c, s) for c, s, _ in _cohort_conditions()]


def flag_conditions(flags: list[str]) -> list[tuple[str, str, Column]]:
    """Side A = flag is 1, side B = flag is 0, one comparison per flag."""
    out = []
    for f in flags:
        out.append((f, "A", F.col(f) == 1))
        out.append((f, "B", F.col(f) == 0))
    return out


def explode_memberships(rows: DataFrame, conditions: list[tuple[str, str, Column]]) -> DataFrame:
    """One row per (row, cohort it belongs to), with ``comparison`` and ``side`` columns."""
    tags = F.array(
        *[F.when(cond, F.struct(F.lit(c).alias("comparison"), F.lit(s).alias("side"))) for c, s, cond in conditions]
    )
    return (
        rows.withColumn("_tag", F.explode(F.filter(tags, lambda t: t.isNotNull())))
        .withColumn("comparison", F.col("_tag.comparison"))
        .withColumn("side", F.col("_tag.side"))
        .drop("_tag")
    )


def target_with_features(features: DataFrame) -> DataFrame:
    """Valid survival targets beside their feature-table row."""
    valid, _ = survival_target(features)
    return valid.join(features, "restaurant_id", "inner")


def cohort_rows(features: DataFrame, conditions: list[tuple[str, str, Column]] | None = None) -> DataFrame:
    """``(comparison, side, restaurant_id, time, event)`` for every valid row of every cohort."""
    tagged = explode_memberships(target_with_features(features), conditions or _cohort_conditions())
    return tagged.select("comparison", "side", "restaurant_id", "time", "event")


def all_cohorts(spark, conditions: list[tuple[str, str, Column]] | None = None) -> DataFrame:
    """The (comparison, side) list, including cohorts that may turn out empty."""
    labels = [(c, s) for c, s, _ in (conditions or _cohort_conditions())]
    return spark.createDataFrame(labels, "comparison string, side string")
