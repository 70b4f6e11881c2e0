"""Season projection models: one least-squares line per target.

The label is the extrapolated season total ``actual + (expected / played) *
(38 - played)`` and the features are the season-to-date count and the expected
value per club match. MLlib's ``LinearRegression`` with the normal-equation
solver sums the 3x3 Gram matrix over the partitions and solves it on the
driver, so training cost is one pass over the rows whatever their number.

Scoring uses the fitted coefficients as column arithmetic. That keeps it inside
whole-stage code generation and makes a null input give a null prediction
rather than an error, which the vector assembler would raise.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchcast.functions.rates import Target, per_match_rate, season_projection

MODEL_SUMMARY_SCHEMA = T.StructType([
    T.StructField("target", T.StringType()),
    T.StructField("weight_actual", T.DoubleType()),
    T.StructField("weight_rate", T.DoubleType()),
    T.StructField("intercept", T.DoubleType()),
    T.StructField("rmse", T.DoubleType()),
    T.StructField("rows_used", T.LongType()),
    T.StructField("rows_left_out", T.LongType()),
])


# Share of the features' variance that must remain when one is explained by the other.
COLLINEAR = 1e-12


class EmptyTrainingSet(ValueError):
    """No row qualifies for fitting a target."""


@dataclass(frozen=True)
class FittedModel:
    target: Target
    pipeline: PipelineModel

    @property
    def regression(self) -> LinearRegressionModel:
        return self.pipeline.stages[-1]

    @property
    def weight_actual(self) -> float:
        return float(self.regression.coefficients[0])

    @property
    def weight_rate(self) -> float:
        return float(self.regression.coefficients[1])

    @property
    def intercept(self) -> float:
        return float(self.regression.intercept)

    def predict(self, actual: Column | str, rate: Column | str) -> Column:
        """``intercept + weight_actual * actual + weight_rate * rate``."""
        a = F.col(actual) if isinstance(actual, str) else actual
        r = F.col(rate) if isinstance(rate, str) else rate
        return (F.lit(self.intercept) + F.lit(self.weight_actual) * a.cast("double")
                + F.lit(self.weight_rate) * r.cast("double"))


def exclusion_reason(target: Target, played: str = "played") -> Column:
    """Why a row cannot be fitted, null if it can: an input that is missing, or is no finite
    number, or no matches played."""

    def missing(name: str) -> Column:
        value = F.col(name).cast("double")
        return value.isNull() | F.isnan(value) | (F.abs(value) == float("inf"))

    return (F.when(missing(played), "missing_played")
            .when(missing(target.actual), "missing_actual")
            .when(missing(target.expected), "missing_expected")
            .when(F.col(played) <= 0, "zero_played"))


def usable(target: Target, played: str = "played") -> Column:
    """Rows a target can be fitted on: those without a reason for exclusion."""
    return exclusion_reason(target, played).isNull()


def training_rows(features: DataFrame, target: Target, played: str = "played") -> DataFrame:
    """Used rows with ``actual``, ``rate`` and ``label`` (double columns)."""
    return features.where(usable(target, played)).select(
        F.col(target.actual).cast("double").alias("actual"),
        per_match_rate(target.expected, played).alias("rate"),
        season_projection(target.actual, target.expected, played).alias("label"))


def fit_statistics(features: DataFrame, targets, played: str = "played") -> dict[str, Row]:
    """Per target the number of usable ``rows`` and how their two features vary, in one pass."""
    def of(t: Target) -> Column:
        ok = usable(t, played)
        actual = F.when(ok, F.col(t.actual).cast("double"))
        rate = F.when(ok, per_match_rate(t.expected, played))
        return F.struct(F.count(actual).alias("rows"), F.var_pop(actual).alias("actual"),
                        F.var_pop(rate).alias("rate"), F.covar_pop(actual, rate).alias("both"))

    return features.agg(*(of(t).alias(t.name) for t in targets)).first().asDict()


def has_unique_fit(statistics: Row) -> bool:
    """Whether least squares have a single solution: there are rows, and neither feature is
    constant or follows from the other."""
    if not statistics["rows"]:
        return False
    product = statistics["actual"] * statistics["rate"]
    return product > 0 and product - statistics["both"] ** 2 > COLLINEAR * product


def fit(features: DataFrame, target: Target, played: str = "played") -> FittedModel:
    """Ordinary least squares with intercept of the label on (actual, rate).

    Fails with :class:`EmptyTrainingSet` when no row qualifies. Collinear
    features still give a fit (MLlib falls back to an iterative solver); the
    weights are then one of many equivalent solutions.
    """
    rows = training_rows(features, target, played)
    assembler = VectorAssembler(inputCols=["actual", "rate"], outputCol="features")
    regression = LinearRegression(featuresCol="features", labelCol="label",
                                  predictionCol="prediction", regParam=0.0,
                                  elasticNetParam=0.0, fitIntercept=True,
                                  standardization=True, solver="normal")
    try:
        pipeline = Pipeline(stages=[assembler, regression]).fit(rows)
    except Exception:
        if not rows.limit(1).count():
            raise EmptyTrainingSet(
                f"no usable training row for {target.name}: every row lacks "
                f"{target.actual}, {target.expected} or a positive {played}") from None
        raise
    return FittedModel(target, pipeline)


def fit_all(features: DataFrame, targets, played: str = "played") -> list[FittedModel]:
    """Fit several targets on one pass over the input.

    The narrow numeric columns are kept (memory, then disk) for the fits, so
    the source is read and parsed once rather than once per target; the copy
    is dropped afterwards and can be rebuilt from the source if an executor
    holding part of it is lost.
    """
    cols = sorted({played, *[c for t in targets for c in (t.actual, t.expected)]})
    narrow = features.select(*cols).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return [fit(narrow, t, played) for t in targets]
    finally:
        narrow.unpersist()


def summarise(spark: SparkSession, features: DataFrame, models: list[FittedModel],
              played: str = "played") -> DataFrame:
    """One row per target: weights, intercept, training RMSE and row counts.

    RMSE and counts of every target come from a single aggregation pass; the
    per-target rows are then unpivoted from that one summary row.
    """
    stats = []
    for i, m in enumerate(models):
        t = m.target
        label = season_projection(t.actual, t.expected, played)
        residual = label - m.predict(t.actual, per_match_rate(t.expected, played))
        ok = F.coalesce(usable(t, played), F.lit(False))
        stats += [F.sqrt(F.avg(F.when(ok, F.pow(residual, 2)))).alias(f"rmse_{i}"),
                  F.count(F.when(ok, 1)).alias(f"used_{i}"),
                  F.count(F.when(~ok, 1)).alias(f"left_{i}")]
    row = features.agg(*stats)
    per_target = F.explode(F.array(*[
        F.struct(F.lit(m.target.name).alias("target"),
                 F.lit(m.weight_actual).alias("weight_actual"),
                 F.lit(m.weight_rate).alias("weight_rate"),
                 F.lit(m.intercept).alias("intercept"),
                 F.col(f"rmse_{i}").alias("rmse"), F.col(f"used_{i}").alias("rows_used"),
                 F.col(f"left_{i}").alias("rows_left_out"))
        for i, m in enumerate(models)]))
    return row.select(per_target.alias("s")).select("s.*")


def save(model: FittedModel, path: str) -> None:
    """Store the fitted pipeline, overwriting what is there."""
    model.pipeline.write().overwrite().save(path)


def load(path: str, target: Target, spark: SparkSession | None = None) -> FittedModel:
    """Restore a stored pipeline for ``target``, in ``spark`` if given."""
    reader = PipelineModel.read()
    return FittedModel(target, (reader.session(spark) if spark else reader).load(path))
