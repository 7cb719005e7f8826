"""Scalar column expressions: flag encoding, elapsed days, dispersion, labels and seeded hashes."""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# Portuguese yes/no labels of the readable reports (precomposed accent).
YES_LABEL = "Sim"
NO_LABEL = "Não"


def flag01(*conditions: Column) -> Column:
    """1 when any condition is true, else 0; a NULL condition counts as false."""
    cond = conditions[0]
    for other in conditions[1:]:
        cond = cond | other
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("int")


def fractional_days(start: Column, end: Column) -> Column:
    """Elapsed time from ``start`` to ``end`` in days, with the fraction kept to the microsecond."""
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / F.lit(float(MICROS_PER_DAY))


def calendar_years_back(ts: Column, years: int = 1) -> Column:
    """``ts`` minus whole calendar years, keeping month, day and time; 29 February maps to 28 February."""
    return ts - F.make_ym_interval(F.lit(years), F.lit(0))


def is_latest(keys: list[str], by: str) -> Column:
    """Whether a row has the greatest ``by`` among those with equal ``keys``; true for one of them if several have it.

    Almost all keys have one row, so no task sorts them before the shuffle, as it would to find a rank.
    """
    return F.lag(F.lit(True)).over(Window.partitionBy(*keys).orderBy(F.desc(by))).isNull()


def population_dispersion(cols: list[Column]) -> tuple[Column, Column]:
    """Population variance (divide by the count) and standard deviation across columns of one row."""
    k = float(len(cols))
    values = [c.cast("double") for c in cols]
    mean = values[0]
    for v in values[1:]:
        mean = mean + v
    mean = mean / F.lit(k)
    var = (values[0] - mean) * (values[0] - mean)
    for v in values[1:]:
        var = var + (v - mean) * (v - mean)
    var = var / F.lit(k)
    return var, F.sqrt(var)


def yes_no(flag: Column) -> Column:
    """'Sim' when the flag is 1, else 'Não' (NULL included)."""
    return F.when(flag == 1, F.lit(YES_LABEL)).otherwise(F.lit(NO_LABEL))


def decimal_text(value: Column, decimals: int = 2) -> Column:
    """A number written with a fixed count of decimals, half away from zero, '.' separator, no grouping."""
    rounded = F.round(value.cast("decimal(38,10)"), decimals).cast(f"decimal(38,{decimals})")
    return rounded.cast("string")


def unit_hash(seed: int, *cols: Column) -> Column:
    """A seeded 64-bit hash of the columns, independent of partitioning and row order."""
    return F.xxhash64(F.lit(int(seed)), *cols)
