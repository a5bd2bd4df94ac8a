"""Predict a run's failure probability from features available at its start time."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.errors import InputError
from lockstep.functions.outcomes import run_failed
from lockstep.functions.times import days_before_latest
from lockstep.operators.joins import lookup
from lockstep.operators.ordered import BEFORE, OrderedGroups
from lockstep.sources.tables import DEPLOY_RUNS, ITEM_CHANGES
from lockstep.storage.scratch import materialize, materialize_and_measure
from lockstep.storage.versions import VersionedStore, open_job_store

FEATURES = ("agent", "environment", "push_size", "has_delete", "track_record")

# Pseudocounts that smooth `track_record`, so that a repository's first few runs do not dominate it.
_PRIOR_FAILURES, _PRIOR_SUCCESSES = 2, 10

# L2 penalty strength as an equivalent number of runs, so it only matters for small training sets.
_REGULARIZATION_IN_RUNS = 2.0

# Agents and environments are hashed into this many features, so the model size does not grow with the data.
_N_HASHED_FEATURES = 1 << 14


def build_run_features(runs: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each run with its `FEATURES`, `n_changes` and `failed` label (null if the run has no log)."""
    failed = F.col("failed")
    is_outcome = F.col("is_outcome")
    runs = runs.withColumn("failed", run_failed())
    common_columns = ["repo_id", "run_id", "failed"]
    start_events = runs.select(
        *common_columns,
        F.col("started_at").alias("at"),
        F.lit(False).alias("is_outcome"),
        "agent",
        "environment",
        "push_id",
    )
    # Clock skew can put a run's finish before its start. Clamp it so the label cannot leak into the run's features.
    outcome_events = runs.dropna(subset=["finished_at", "failed"]).select(
        *common_columns,
        F.greatest("started_at", "finished_at").alias("at"),
        F.lit(True).alias("is_outcome"),
    )
    timeline = OrderedGroups(["repo_id"], ["at", "is_outcome", "run_id"])
    events = timeline.split(
        start_events.unionByName(outcome_events, allowMissingColumns=True)
    )
    events = timeline.annotate(
        events,
        n_failed=BEFORE.total(is_outcome & failed),
        n_succeeded=BEFORE.total(is_outcome & ~failed),
    )

    pushes = changes.groupBy("push_id").agg(
        F.count_distinct("change_id").alias("n_changes"),
        F.max(F.col("is_delete").cast("int")).alias("has_delete"),
    )
    track_record = F.log1p(F.col("n_failed") / _PRIOR_FAILURES) - F.log1p(
        F.col("n_succeeded") / _PRIOR_SUCCESSES
    )
    # Manually triggered runs have a null `push_id`. Give each a unique join key to avoid null-key skew.
    join_key = F.struct(
        F.col("push_id").isNull().alias("by_hand"),
        F.coalesce("push_id", "run_id").alias("id"),
    )
    pushes = pushes.withColumn(
        "key", F.struct(F.lit(False).alias("by_hand"), F.col("push_id").alias("id"))
    )
    return (
        lookup(
            events.filter(~is_outcome).withColumn("key", join_key),
            pushes.drop("push_id"),
            ["key"],
            "left",
        )
        .fillna(0, ["n_changes", "has_delete"])
        .withColumns(
            {
                "push_size": F.log1p("n_changes"),
                "track_record": F.round(track_record, 1),
            }
        )
        .select(
            "run_id", F.col("at").alias("started_at"), "n_changes", "failed", *FEATURES
        )
    )


def _hash_features(run_features: DataFrame, n_features: int) -> DataFrame:
    return FeatureHasher(
        inputCols=list(FEATURES), outputCol="features", numFeatures=n_features
    ).transform(run_features)


def train_risk_model(run_features: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression to the features of labeled runs.

    Runs with the same features and label become one weighted example, so the full history is scanned only once.
    """
    examples = run_features.select(
        F.col("failed").cast("double").alias("label"), *FEATURES
    )
    # One placeholder example per class keeps the fit defined when the training set is empty or has a single class.
    placeholders = run_features.sparkSession.range(2, numPartitions=1).select(
        F.col("id").cast("double").alias("label")
    )
    examples = (
        examples.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("label", *FEATURES)
        .count()
    )
    examples, n_runs = materialize_and_measure(examples, F.sum("count"))
    reg_param = _REGULARIZATION_IN_RUNS / n_runs
    estimator = LogisticRegression(
        weightCol="count", regParam=reg_param, standardization=False, tol=1e-4
    )
    return estimator.fit(_hash_features(examples, _N_HASHED_FEATURES))


def score_runs(model: LogisticRegressionModel, run_features: DataFrame) -> DataFrame:
    """Predict each run's failure probability, `risk`, from its features."""
    risk = vector_to_array(F.col("probability"))[1].alias("risk")
    return model.transform(_hash_features(run_features, model.numFeatures)).select(
        "run_id", "n_changes", "failed", risk
    )


def run_failure_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    holdout_days: int = 45,
    output_dir: str | None = None,
) -> DataFrame:
    """Train a failure risk model on older runs, save it, and score the runs in the holdout period."""
    run_features = build_run_features(
        DEPLOY_RUNS.load(spark, data_dir), ITEM_CHANGES.load(spark, data_dir)
    )
    run_features = materialize(run_features.dropna(subset=["failed"]))
    is_training = F.col("started_at") < days_before_latest(
        run_features, "started_at", holdout_days
    )
    with open_job_store(spark, output_dir, "run_failure_risk").new_version() as version:
        train_risk_model(run_features.filter(is_training)).save(version.path("model"))
    # Reload the model for scoring: the fitted instance references the session, which cannot be serialized to tasks.
    return score_runs(
        LogisticRegressionModel.load(version.path("model")),
        run_features.filter(~is_training),
    )


def score_with_stored_model(
    spark: SparkSession, data_dir: str, *, model_dir: str
) -> DataFrame:
    """Score all runs, including unfinished ones, with the latest model saved by `run_failure_risk`."""
    version = VersionedStore(spark, model_dir).latest()
    if version is None:
        raise InputError(f"no model is stored in {model_dir}")
    run_features = build_run_features(
        DEPLOY_RUNS.load(spark, data_dir), ITEM_CHANGES.load(spark, data_dir)
    )
    return score_runs(LogisticRegressionModel.load(version.path("model")), run_features)
