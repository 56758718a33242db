"""Logistic regression model that predicts account deletion within four weeks."""

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    least,
    lit,
    log1p,
    max_by,
    struct,
    when,
    year,
)

from feedops.execution import materialize
from feedops.functions.times import DAY_MICROS, to_utc, micros_between
from feedops.plans.user_changes import USER_LOG

HORIZON = timedelta(days=28)

_FEATURES = (
    "age",
    "age_unknown",
    "gender",
    "news_category",
    "idle_share",
    "recent_activity",
)
_NUM_HASHED_FEATURES = 4_096
_VALID_AGE_RANGE = (10, 100)
_DEFAULT_AGE = 40


def build_user_examples(changes: DataFrame, cutoff: datetime) -> DataFrame:
    """Return point-in-time features for each user that existed at `cutoff`.

    The `deleted` label is true if the account was deleted within `HORIZON` after `cutoff`.
    """
    cutoff = to_utc(cutoff)
    event_time = col("timestamp")
    state_cols = ["timestamp", "date_of_birth", "gender", "news_category"]
    state = struct(USER_LOG.is_delete.alias("is_delete"), *state_cols)
    age = cutoff.year - year("state.date_of_birth")
    valid_age = when(age.between(*_VALID_AGE_RANGE), age)
    idle_days = micros_between("state.timestamp", lit(cutoff)) / DAY_MICROS
    return (
        changes.filter(event_time <= cutoff + HORIZON)
        .groupBy("id")
        .agg(
            max_by(state, when(event_time <= cutoff, USER_LOG.precedence)).alias(
                "state"
            ),
            count_if((event_time > cutoff - HORIZON) & (event_time <= cutoff)).alias(
                "recent_changes"
            ),
            bool_or(USER_LOG.is_delete & (event_time > cutoff)).alias("deleted"),
        )
        .filter(~col("state.is_delete"))
        .select(
            "id",
            "deleted",
            coalesce(valid_age - _DEFAULT_AGE, lit(0)).alias("age"),
            valid_age.isNull().cast("int").alias("age_unknown"),
            "state.gender",
            "state.news_category",
            least(idle_days / HORIZON.days, lit(1.0)).alias("idle_share"),
            log1p("recent_changes").alias("recent_activity"),
        )
    )


def train(changes: DataFrame, cutoff: datetime) -> LogisticRegressionModel:
    """Train on the user snapshot four weeks before `cutoff`, whose labels are known by `cutoff`.

    One synthetic example per class keeps the fit well defined on a short or single-class history.
    """
    prior_examples = changes.sparkSession.range(2).select(
        (col("id") == 1).alias("deleted")
    )
    examples = build_user_examples(changes, cutoff - HORIZON).unionByName(
        prior_examples, allowMissingColumns=True
    )
    estimator = LogisticRegression(regParam=0.01, maxIter=50, tol=1e-4)
    return estimator.fit(_vectorize_features(materialize(examples)))


def score(model: LogisticRegressionModel, users: DataFrame) -> DataFrame:
    """Return the predicted `risk` and actual label for each user from `build_user_examples`."""
    risk = vector_to_array("probability")[1].alias("risk")
    return model.transform(_vectorize_features(users)).select("id", "deleted", risk)


def area_under_roc(scored_df: DataFrame) -> float:
    labelled_df = scored_df.withColumn("label", col("deleted").cast("double"))
    return BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(labelled_df)


def _vectorize_features(users: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        inputCols=_FEATURES, outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )
    return hasher.transform(users).withColumn("label", col("deleted").cast("double"))
