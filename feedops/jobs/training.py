"""Jobs that train a model on data before a cutoff, save it, and score data after the cutoff.

Scoring uses the saved model because a freshly fitted model still references its SparkSession, which
cannot be serialized to executors.
"""

from datetime import datetime

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from feedops.execution import materialize, observe_metrics
from feedops.functions.times import to_utc
from feedops.functions.vectors import cosine, is_usable
from feedops.models import deletion_risk, temperature
from feedops.models.title_encoder import TitleEncoder
from feedops.sources.tables import Metrics
from feedops.sources.warehouse import Warehouse


def publish_title_encoder(
    warehouse: Warehouse, title_vectors: DataFrame
) -> TitleEncoder:
    """Train an encoder on the usable title vectors, save it, and return the saved model."""
    examples = title_vectors.filter(is_usable("embedding")).withColumnRenamed(
        "title", "text"
    )
    model_path = warehouse.save_model(
        "title_encoder", TitleEncoder.train(examples).save
    )
    return TitleEncoder.load(warehouse.spark, model_path)


def train_title_encoder(
    warehouse: Warehouse, news: DataFrame, title_vectors: DataFrame, cutoff: datetime
) -> Metrics:
    """Train on titles stored before `cutoff` and write `title_predictions` for all other titles."""
    titles = materialize(
        news.filter(col("title").isNotNull())
        .groupBy("title")
        .agg(F.min("stored_at").alias("first_stored"))
        .join(title_vectors.filter(is_usable("embedding")), "title", "left")
    )
    is_training = col("embedding").isNotNull() & (col("first_stored") < to_utc(cutoff))
    encoder = publish_title_encoder(warehouse, titles.filter(is_training))

    held_out = titles.filter(~is_training)
    texts = held_out.withColumnRenamed("title", "text")
    predictions = encoder.encode(texts).toDF("title", "predicted")
    scored, observation = observe_metrics(
        held_out.join(predictions, "title").withColumn(
            "cosine", cosine("predicted", "embedding")
        ),
        mean_cosine=avg("cosine"),
        baseline_mean_cosine=avg(cosine(lit(encoder.mean()), "embedding")),
    )
    warehouse.publish(
        "title_predictions", scored.select("title", "predicted", "cosine")
    )
    return warehouse.report("train_title_encoder", observation.get)


def train_temperature_model(
    warehouse: Warehouse, weather: DataFrame, cutoff: datetime
) -> Metrics:
    """Train on readings before `cutoff` and write `temperature_forecasts` for the rest."""
    examples = materialize(temperature.build_forecast_examples(weather))
    is_training = col("timestamp") < to_utc(cutoff)
    model_path = warehouse.save_model(
        "temperature", temperature.train(examples.filter(is_training)).save
    )
    forecasts, observation = observe_metrics(
        temperature.predict(
            LinearRegressionModel.load(model_path), examples.filter(~is_training)
        ),
        mean_absolute_error=avg(F.abs(col("predicted") - col("actual"))),
        baseline_mean_absolute_error=avg(F.abs(col("baseline") - col("actual"))),
    )
    warehouse.publish("temperature_forecasts", forecasts)
    return warehouse.report("train_temperature_model", observation.get)


def train_deletion_model(
    warehouse: Warehouse, changes: DataFrame, cutoff: datetime
) -> Metrics:
    """Train on changes up to `cutoff` and write `deletion_risks` for the users as of `cutoff`."""
    model_path = warehouse.save_model(
        "deletion_risk", deletion_risk.train(changes, cutoff).save
    )
    model = LogisticRegressionModel.load(model_path)
    scored = deletion_risk.score(
        model, deletion_risk.build_user_examples(changes, cutoff)
    )
    user_count = warehouse.publish("deletion_risks", scored)
    auc = (
        deletion_risk.area_under_roc(warehouse.read("deletion_risks"))
        if user_count
        else None
    )
    return warehouse.report(
        "train_deletion_model", {"users": user_count, "area_under_roc": auc}
    )
