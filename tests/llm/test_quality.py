import random

import pytest

from landfall.llm.quality import (
    QualityRules,
    filter_by_quality,
    compute_quality_metrics,
)
from landfall.llm.queries import quality_report
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    evaluate_column,
    documents,
    keeps_clashing_columns,
    generate_text,
    load_sample_texts,
    read_table_rows,
    with_conflicting_columns,
)

NGRAM_LENGTHS = list(QualityRules().max_ngram_shares)


def test_quality_metrics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "b",
        "é",
        "longer-than-eight",
        "longer-than-eighty",
        "#",
        " ",
        " ",
        "\n",
        "\t",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        generate_text(1, 120_000, vocabulary=40),
        "x" * 1_000_000,
    ]
    metrics = evaluate_column(spark, texts, compute_quality_metrics("text"))
    assert [row.asDict() for row in metrics] == [
        brute_force.compute_repetition_metrics(t, NGRAM_LENGTHS) for t in texts
    ]


def test_each_rule_filters_out_low_quality_text(spark):
    low_quality_texts = [
        *EDGE_CASE_TEXTS,
        generate_text(2, 49),
        f"{generate_text(3, 30)} " * 3,
        generate_text(4, 80).replace(" ", " | "),
        "\n".join(
            f"{generate_text(seed, 2)}\nsubscribe-to-our-newsletter"
            for seed in range(40)
        ),
    ]
    df = documents(
        spark,
        [
            (-1, generate_text(1, 50)),
            (-1, generate_text(1, 50)),
            *enumerate(low_quality_texts),
        ],
    )
    valid_rows = filter_by_quality(with_conflicting_columns(df)).collect()
    assert [row.doc_id for row in valid_rows] == [-1, -1] and keeps_clashing_columns(
        valid_rows[0]
    )


def test_filter_evaluates_udf_once_without_shuffle(spark):
    plan = (
        filter_by_quality(documents(spark, ["a"]))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_empty_input_returns_no_rows(spark):
    assert filter_by_quality(documents(spark, [])).collect() == []


def test_rejects_ngram_length_of_one():
    with pytest.raises(ValueError):
        QualityRules(max_ngram_shares={1: 0.5})


def test_quality_report_matches_brute_force_and_agrees_with_labels(spark, sample_dir):
    report = {
        row.doc_id: row.asDict() for row in quality_report(spark, sample_dir).collect()
    }
    for doc_id, text in load_sample_texts(sample_dir).items():
        expected = brute_force.compute_repetition_metrics(text, [])
        base_failed = (
            expected["n_words"] < 50
            or 2 * expected["n_repeat_words"] > expected["n_words"]
        )
        assert (expected | {"base_failed": base_failed}).items() <= report[
            doc_id
        ].items()
    labels = read_table_rows(sample_dir, "labels")
    labelled_rows = [(report[label["doc_id"]], label["quality"]) for label in labels]
    agreements = [
        row["kept"] == quality
        for row, quality in labelled_rows
        if not row["base_failed"]
    ]
    assert sum(agreements) >= 0.98 * len(agreements)
