"""Predict the probability that an incident results in an arrest.

The model uses the arrest rate of the incident's type as a baseline. A logistic regression then
adjusts that rate for location type, time, district and the domestic flag. Feature hashing keeps
the regression at a fixed size and lets it handle unseen categories.
"""

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    floor,
    greatest,
    hour,
    isnull,
    lit,
    log,
    log1p,
    trim,
    upper,
    when,
    year,
    zeroifnull,
)

from beatbook.operators.counting import sum_columns
from beatbook.operators.filters import drop_nulls
from beatbook.operators.versions import get_current_versions
from beatbook.sources.folders import FolderManager
from beatbook.sources.tables import read_incidents
from beatbook.workspace import materialize, resolve_output_folder, store

_INPUT_COLUMNS = (
    "occurred_at",
    "primary_type",
    "location_description",
    "district",
    "domestic",
)
_CORRECTION_FEATURES = ["setting", "time_of_day", "era", "district", "domestic"]
_ERA_YEARS = 3
_NUM_HASHED_FEATURES = 512
# Regularization shrinks a coefficient by half when it is based on about this many incidents.
_SMOOTHING_WEIGHT = 25


class ArrestModel:
    """An arrest model persisted at ``path`` that scores incidents from year ``score_from`` on."""

    def __init__(self, spark: SparkSession, path: str, score_from: int):
        self._spark = spark
        self._path = path
        self._types_path = f"{path}/type_rates"
        self._pipeline_path = f"{path}/corrections"
        # Arrest rates drift, so bucket years into eras, counting back from the scoring period.
        # Scored years share the most recent training era.
        years_back = greatest(score_from - 1 - year("occurred_at"), lit(0))
        self._terms = {
            "kind": upper(trim("primary_type")),
            "setting": upper(trim("location_description")),
            "time_of_day": floor(hour("occurred_at") / 6),
            "era": floor(years_back / _ERA_YEARS),
        }

    def train(self, labelled: DataFrame) -> None:
        """Train on incidents with an ``arrest`` label and save the model; its path must not exist."""
        FolderManager(self._spark).require_absent(self._path)
        group_counts = materialize(self._cells(labelled))
        row_count, arrest_count = group_counts.agg(
            *sum_columns("rows", "arrests")
        ).first()
        _compute_type_rates(group_counts, arrest_count / row_count).write.parquet(
            self._types_path
        )
        hasher = FeatureHasher(
            inputCols=_CORRECTION_FEATURES,
            categoricalCols=_CORRECTION_FEATURES,
            outputCol="features",
            numFeatures=_NUM_HASHED_FEATURES,
        )
        regression = GeneralizedLinearRegression(
            family="binomial",
            labelCol="rate",
            weightCol="rows",
            offsetCol="log_odds",
            fitIntercept=False,
            predictionCol="probability",
            regParam=_SMOOTHING_WEIGHT / row_count,
            tol=1e-3,
        )
        group_rates = self._with_log_odds(group_counts).withColumn(
            "rate", col("arrests") / col("rows")
        )
        hashed = materialize(
            hasher.transform(group_rates).select("features", "rate", "rows", "log_odds")
        )
        PipelineModel([hasher, regression.fit(hashed)]).save(self._pipeline_path)

    def score(self, incidents: DataFrame) -> DataFrame:
        """Add ``probability`` using the saved model. Unseen types use the overall base rate."""
        prepared = self._with_log_odds(incidents.withColumns(self._terms))
        scored = PipelineModel.load(self._pipeline_path).transform(prepared)
        return scored.select(*incidents.columns, "probability")

    def _cells(self, labelled: DataFrame) -> DataFrame:
        """Aggregate incidents by feature values so training iterations do not rescan the history."""
        observed = (
            labelled.withColumns(self._terms)
            .groupBy("kind", *_CORRECTION_FEATURES)
            .agg(count("*").alias("rows"), count_if("arrest").alias("arrests"))
        )
        # One pseudocount per class keeps the log-odds finite if the history lacks either or both.
        prior = self._spark.sql("SELECT 2 AS rows, 1 AS arrests")
        return observed.unionByName(prior, allowMissingColumns=True)

    def _with_log_odds(self, df: DataFrame) -> DataFrame:
        type_rates = self._spark.read.schema("kind string, type_rate double").parquet(
            self._types_path
        )
        overall_rate = (
            type_rates.filter(isnull("kind")).agg(F.max("type_rate")).scalar()
        )
        rate = coalesce("type_rate", overall_rate)
        return df.join(type_rates, "kind", "left").withColumn(
            "log_odds", log(rate) - log1p(-rate)
        )


def compare_with_type_rates(scored: DataFrame, labelled: DataFrame) -> DataFrame:
    """Return one row with the mean squared error of the model and of a per-type rate baseline."""
    label = col("arrest").cast("double")
    type_rates = labelled.groupBy("primary_type").agg(avg(label).alias("rate"))
    baseline_rate = coalesce("rate", labelled.agg(avg(label)).scalar())
    model_error = F.sum((label - col("probability")) ** 2)
    return (
        drop_nulls(scored, "arrest")
        .groupBy("primary_type", "arrest")
        .agg(count("*").alias("rows"), model_error.alias("model"))
        .join(type_rates, "primary_type", "left")
        .withColumn("baseline", col("rows") * (label - baseline_rate) ** 2)
        .agg(
            zeroifnull(F.sum("rows")).alias("rows"),
            (F.sum("model") / F.sum("rows")).alias("model_error"),
            (F.sum("baseline") / F.sum("rows")).alias("baseline_error"),
        )
    )


def train_and_score_arrests(
    incidents: DataFrame,
    model_path: str,
    score_from: int = 2018,
    report: Callable[[str], None] = print,
) -> DataFrame:
    """Train on the years before ``score_from``, save the model and score the remaining years."""
    current = store(
        get_current_versions(incidents).select("id", "arrest", *_INPUT_COLUMNS)
    )
    in_scoring_period = year("occurred_at") >= score_from
    labelled = drop_nulls(current.filter(~in_scoring_period), "arrest")
    model = ArrestModel(incidents.sparkSession, model_path, score_from)
    model.train(labelled)
    predictions = model.score(current.filter(in_scoring_period))
    scored = store(predictions.select("id", "arrest", "probability", "primary_type"))
    row_count, model_error, baseline_error = compare_with_type_rates(
        scored, labelled
    ).first()
    report(
        f"Mean squared error over {row_count} incidents from {score_from} on: "
        f"model {model_error or 0:.5f}, arrest rate of the type {baseline_error or 0:.5f}"
    )
    return scored.drop("primary_type")


def arrest_likelihood_model(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    *,
    score_from: int = 2018,
) -> DataFrame:
    """Train the arrest probability model, save it as ``arrest_model`` and score later years.

    Returns each scored incident's ``id``, actual ``arrest`` and predicted ``probability``, and
    prints the model's error alongside that of the per-type arrest rate baseline.
    """
    model_path = f"{resolve_output_folder(spark, output_root)}/arrest_model"
    return train_and_score_arrests(
        read_incidents(spark, data_dir), model_path, score_from
    )


def _compute_type_rates(group_counts: DataFrame, overall_rate: float) -> DataFrame:
    """Compute per-type arrest rates, smoothed to avoid 0 and 1. A null type gets the overall rate."""
    smoothed_rate = (F.sum("arrests") + overall_rate) / (F.sum("rows") + 1)
    rate = when(isnull("kind"), overall_rate).otherwise(smoothed_rate)
    return group_counts.groupBy("kind").agg(rate.alias("type_rate"))
