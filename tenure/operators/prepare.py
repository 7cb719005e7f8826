"""Model inputs: the right-censored target, mean imputation and population standardisation.

The imputer and scaler are ``pyspark.ml`` estimators, so they fit with one
aggregation each, persist with ``save``/``load`` and compose in a ``Pipeline``.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def survival_target(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split feature rows into a valid ``(restaurant_id, event, time)`` target and a quarantine.

    A row is valid when its lifetime is known and not negative and its cancellation
    flag is known. Quarantined rows keep their id and the reason they failed.
    """
    days, deleted = F.col("survival_days"), F.col("is_deleted")
    reason = (
        F.when(days.isNull() & deleted.isNull(), "no profile")
        .when(days.isNull(), "no lifetime")
        .when(days < 0, "cancelled before sign-up")
        .when(deleted.isNull(), "no cancellation flag")
    )
    tagged = features.withColumn("_reason", reason)
    valid = tagged.where(F.col("_reason").isNull()).select(
        "restaurant_id", (deleted == 1).alias("event"), days.cast("double").alias("time")
    )
    quarantine = tagged.where(F.col("_reason").isNotNull()).select(
        "restaurant_id", "survival_days", "is_deleted", F.col("_reason").alias("reason")
    )
    return valid, quarantine


class _HasInputCols(Params):
    inputCols = Param(Params._dummy(), "inputCols", "feature columns, in model order", TypeConverters.toListString)

    def getInputCols(self) -> list[str]:
        return self.getOrDefault(self.inputCols)


class MeanImputer(Estimator, _HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Learns each column's mean over non-NULL values; all-NULL columns fail the fit by name."""

    @keyword_only
    def __init__(self, *, inputCols: list[str] | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "MeanImputerModel":
        cols = self.getInputCols()
        row = dataset.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in cols]).first()
        empty = [c for c in cols if row[c] is None]
        if empty:
            raise ValueError(f"cannot impute columns that are NULL on every row: {', '.join(empty)}")
        return MeanImputerModel(inputCols=cols, means=[float(row[c]) for c in cols])


class MeanImputerModel(Model, _HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    means = Param(Params._dummy(), "means", "learned column means", TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, *, inputCols: list[str] | None = None, means: list[float] | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def getMeans(self) -> list[float]:
        return self.getOrDefault(self.means)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        fills = dict(zip(self.getInputCols(), self.getMeans()))
        return dataset.select(
            *[
                F.coalesce(F.col(c).cast("double"), F.lit(fills[c])).alias(c) if c in fills else F.col(c)
                for c in dataset.columns
            ]
        )


class PopulationScaler(Estimator, _HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Centres columns and divides by the population deviation (by 1 for a constant column)."""

    @keyword_only
    def __init__(self, *, inputCols: list[str] | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "PopulationScalerModel":
        cols = self.getInputCols()
        aggs = []
        for c in cols:
            aggs += [F.avg(F.col(c).cast("double")).alias(f"m_{c}"), F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}")]
        row = dataset.agg(*aggs).first()
        means = [float(row[f"m_{c}"] or 0.0) for c in cols]
        scales = [float(row[f"s_{c}"]) if row[f"s_{c}"] else 1.0 for c in cols]
        return PopulationScalerModel(inputCols=cols, means=means, scales=scales)


class PopulationScalerModel(Model, _HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    means = Param(Params._dummy(), "means", "learned column means", TypeConverters.toListFloat)
    scales = Param(Params._dummy(), "scales", "population deviations, 1 for constant columns", TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, *, inputCols=None, means=None, scales=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        stats = {c: (m, s) for c, m, s in zip(self.getInputCols(), self.getOrDefault(self.means), self.getOrDefault(self.scales))}
        return dataset.select(
            *[
                ((F.col(c).cast("double") - F.lit(stats[c][0])) / F.lit(stats[c][1])).alias(c) if c in stats else F.col(c)
                for c in dataset.columns
            ]
        )
