"""Jobs that train and save the models and evaluate them on held-out data."""

import logging
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.responses import is_successful_download
from landfall.functions.times import timestamp_ntz_literal
from landfall.models import datasource
from landfall.models.download_failure import FailureModel
from landfall.plans.outputs import resolve_output_folder
from landfall.runtime.workspace import checkpoint
from landfall.sources.current import current_ledger
from landfall.sources.tables import read_table
from landfall.storage.versioned import save_table

log = logging.getLogger(__name__)

DEFAULT_TRAINING_END = datetime(2024, 2, 1)


def predict_datasource(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict a datasource for ledger URLs that have none.

    A hash-based split holds out 3/16 of the labelled URLs, whose predictions are also returned.
    Saves the classifier and writes its path and holdout accuracy to ``evaluation``.
    """
    output_root = resolve_output_folder(spark, out_dir)
    examples = checkpoint(datasource.build_examples(current_ledger(spark, data_dir)))
    is_train = F.col("label").isNotNull() & ~F.sha2("url", 256).rlike("^[012]")
    model = datasource.fit(examples.where(is_train))
    model_path = f"{output_root}/models/{uuid4().hex}" if model else None
    if model:
        model.save(model_path)
    predictions = datasource.predict(model, examples.where(~is_train))
    is_correct = F.col("predicted") == F.col("label")
    evaluation = predictions.agg(
        F.lit(model_path).cast("string").alias("model_path"),
        F.count("label").alias("n_held_out"),
        F.avg(is_correct.cast("int")).alias("accuracy"),
    )
    _report_evaluation(evaluation, output_root)
    return predictions


def predict_download_failure(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    training_end: datetime = DEFAULT_TRAINING_END,
) -> DataFrame:
    """Train on attempts before ``training_end`` and predict the failure probability of later ones.

    Writes the fitted counts to ``model``. Writes the mean squared error to ``evaluation``, along
    with that of a baseline that always predicts the overall failure rate.
    """
    output_root = resolve_output_folder(spark, out_dir)
    downloads = read_table(spark, data_dir, "downloads")
    attempts = checkpoint(
        downloads.select(
            "response_id",
            "url",
            "fetched_at",
            (~is_successful_download()).alias("failed"),
        )
    )
    is_train = F.col("fetched_at") < timestamp_ntz_literal(training_end)
    model = FailureModel.fit(attempts.where(is_train), f"{output_root}/model")
    scored = model.score(attempts.where(~is_train)).select(
        "response_id", "failed", "p_fail"
    )
    label = F.col("failed").cast("int")
    evaluation = scored.withColumn("constant", model.overall_rate()).agg(
        F.count("*").alias("n_scored"),
        F.avg((F.col("p_fail") - label) ** 2).alias("model_error"),
        F.avg((F.col("constant") - label) ** 2).alias("constant_error"),
    )
    _report_evaluation(evaluation, output_root)
    return scored


def _report_evaluation(evaluation: DataFrame, output_root: str) -> None:
    log.info(
        "held-out result: %s",
        save_table(evaluation, f"{output_root}/evaluation").first(),
    )
