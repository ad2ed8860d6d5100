"""Tests for model accuracy on the holdout set and for data leakage from it."""

import hashlib
from datetime import datetime
from statistics import fmean

import pytest
from pyspark.ml import PipelineModel

from landfall.models import datasource
from landfall.models.download_failure import FailureModel
from landfall.plans.predictions import (
    DEFAULT_TRAINING_END,
    predict_datasource,
    predict_download_failure,
)
from landfall.sources.tables import read_table
from landfall.storage.versioned import read_saved_table
from tests.brute_force.common import good, group_by
from tests.support import LARGE_INPUT_CONF, load_tables, response, settings, values


def is_held_out(url):
    return hashlib.sha256((url or "").encode()).hexdigest()[0] in "012"


def labels(ledger):
    rows_by_url = group_by(
        (row for row in ledger if row["url"]), lambda row: row["url"]
    )
    return {
        url: min((row["datasource"] for row in rows if row["datasource"]), default=None)
        for url, rows in rows_by_url.items()
    }


def test_predicts_datasource_for_held_out_and_unlabelled_urls(spark, data_dir):
    url_labels = labels(load_tables(data_dir)["file_ledger"])
    train_labels = {
        url: label
        for url, label in url_labels.items()
        if label and not is_held_out(url)
    }
    rows = predict_datasource(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        url_labels.items() - train_labels.items()
    )
    assert all(row["predicted"] in train_labels.values() for row in rows)
    assert all(0 <= row["confidence"] <= 1 for row in rows)


def test_datasource_model_meets_accuracy_threshold_and_is_saved(spark, sample_dir, out):
    predictions = values(predict_datasource(spark, sample_dir, out))
    is_correct = [label == predicted for _, label, predicted, _ in predictions if label]
    assert len(is_correct) >= 40 and fmean(is_correct) >= 0.5

    [(path, n_held_out, accuracy)] = values(
        read_saved_table(spark, f"{out}/evaluation")
    )
    assert (n_held_out, accuracy) == (len(is_correct), pytest.approx(fmean(is_correct)))
    examples = datasource.build_examples(read_table(spark, sample_dir, "file_ledger"))
    assert set(predictions) <= set(
        values(datasource.predict(PipelineModel.load(path), examples))
    )


def test_predictions_are_independent_of_held_out_labels_and_partitioning(
    spark, sample_dir, tables
):
    columns = ("url", "predicted", "confidence")
    relabelled_rows = [
        row | {"datasource": "other"} if is_held_out(row["url"]) else row
        for row in reversed(load_tables(sample_dir)["file_ledger"])
    ]
    with settings(spark, LARGE_INPUT_CONF):
        actual = values(
            predict_datasource(spark, tables(file_ledger=relabelled_rows)), *columns
        )
    assert actual == values(predict_datasource(spark, sample_dir), *columns)


@pytest.mark.parametrize(("label", "confidence"), [(None, None), ("census", 1.0)])
def test_predict_datasource_handles_zero_or_one_label(spark, tables, label, confidence):
    assert not is_held_out("1")
    data_dir = tables(file_ledger=[{"url": "1", "datasource": label}, {"url": "b"}])
    assert ("b", None, label, confidence) in values(predict_datasource(spark, data_dir))


def test_scores_all_attempts_at_or_after_training_cutoff(spark, data_dir):
    downloads = load_tables(data_dir)["downloads"]
    held_out = [row for row in downloads if row["fetched_at"] >= DEFAULT_TRAINING_END]
    rows = predict_download_failure(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (r["response_id"], not good(r)) for r in held_out
    )
    assert all(0 <= row["p_fail"] <= 1 for row in rows)


def test_failure_model_beats_constant_baseline_and_is_saved(spark, sample_dir, out):
    downloads = load_tables(sample_dir)["downloads"]
    base_rate = fmean(
        not good(row) for row in downloads if row["fetched_at"] < DEFAULT_TRAINING_END
    )
    predictions = predict_download_failure(spark, sample_dir, out)
    rows = predictions.collect()
    brier_score = fmean((row["p_fail"] - row["failed"]) ** 2 for row in rows)
    baseline_brier_score = fmean((base_rate - row["failed"]) ** 2 for row in rows)
    assert len(rows) >= 300 and brier_score <= 0.95 * baseline_brier_score

    [saved_metrics] = values(read_saved_table(spark, f"{out}/evaluation"))
    assert saved_metrics == pytest.approx(
        (len(rows), brier_score, baseline_brier_score)
    )
    saved_model = FailureModel.load(spark, f"{out}/model")
    columns = ("response_id", "p_fail")
    rescored = saved_model.score(read_table(spark, sample_dir, "downloads"))
    assert set(values(predictions, *columns)) < set(values(rescored, *columns))


def test_failure_scores_are_independent_of_held_out_outcomes(spark, sample_dir, tables):
    relabelled_rows = [
        (
            row | {"status": 500, "content": None}
            if row["fetched_at"] >= DEFAULT_TRAINING_END
            else row
        )
        for row in load_tables(sample_dir)["downloads"]
    ]
    original_scores, relabelled_scores = (
        values(predict_download_failure(spark, data_dir), "response_id", "p_fail")
        for data_dir in (sample_dir, tables(downloads=relabelled_rows))
    )
    assert original_scores == relabelled_scores


def test_failure_probability_defaults_to_half_without_training_data(spark, tables):
    data_dir = tables(
        downloads=[response(1, "u", b"", fetched_at=datetime(2024, 2, 1))]
    )
    assert values(predict_download_failure(spark, data_dir)) == [(1, False, 0.5)]


def test_feature_count_is_independent_of_label_count(spark):
    def make_examples(n_labels):
        return spark.range(n_labels).selectExpr(
            "string(id) AS label", "array(int(id)) AS words"
        )

    assert (
        datasource.fit(make_examples(1100)).stages[0].getNumFeatures()
        == datasource.N_FEATURES
    )
    with pytest.raises(ValueError, match="10000 labels"):
        datasource.fit(make_examples(10_000))
