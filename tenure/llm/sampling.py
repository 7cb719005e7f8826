"""Fixed training splits and bounded samples by a hash of the id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the third of documents kept for evaluation: crc32 of the id as text leaves 1 modulo 3."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def bounded_sample(rows: DataFrame, stratum: str, per_stratum: int, key: str = "doc_id") -> DataFrame:
    """About `per_stratum` rows of each value of `stratum` at most, chosen by a hash of the key.

    Only the two named columns are read to count the strata. Rows whose stratum is null are left out.
    """
    rows = rows.where(F.col(stratum).isNotNull())
    sizes = rows.groupBy(stratum).count().withColumnRenamed("count", "_n")
    draw = F.pmod(F.xxhash64(key), F.lit(1 << 30)) / float(1 << 30)
    return rows.join(F.broadcast(sizes), stratum).where(draw * F.col("_n") < per_stratum).drop("_n")
