import random

import numpy as np
import pytest

from landfall.llm.calibration import fit_calibration, sigmoid
from landfall.llm.pii.boosting import fit_boosted_trees, predict_margins
from landfall.llm.pii.detector import (
    train_default_detector,
    find_pii_spans,
    redact_pii,
    train_detector,
)
from landfall.llm.pii.examples import generate_labelled_sentences
from landfall.llm.queries import personal_data_report
from tests.llm import brute_force
from tests.llm.brute_force import PII_PATTERNS
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    evaluate_column,
    generate_text,
    load_sample_texts,
)

# All addresses and numbers in this file are synthetic test data.
REDACTION_CASES = {
    "Écrivez à ana.b@mail.example.org.": "Écrivez à [EMAIL].",
    "seen at 203.0.113.9, paid with 4111 1111 1111 1111": "seen at [IP], paid with [CARD]",
    "dial +1 (202) 555-0143 today": "dial [PHONE] today",
    "we are on (202) 555-0143 today": "we are on [LOCAL_PHONE] today",
    "see ana (at) example (dot) com for more": "see [SPELLED_EMAIL] for more",
    "the SSN is 078-05-1120": "the SSN is [NATIONAL_ID]",
    "born 1984-03-12 in town": "born [BIRTH_DATE] in town",
    "send it to DE89370400440532013000 now": "send it to [IBAN] now",
    "+1 (202) 555-0143 4012888888881881 203.0.113.9": "[LOCAL_PHONE] [CARD_NUMBER] [IP]",
}
NON_PII_TEXTS = [
    "published 1984-03-12 in town",
    "order number 2025550143 has shipped",
    "the ratio is 0.5772156649015328",
    "from 1914-1918 at 12:30:45, version 999.1.2.3",
]


@pytest.fixture(scope="module")
def detector(spark):
    return train_default_detector(spark)


def test_rule_based_spans_match_reference_regexes(spark, detector):
    rng = random.Random(1)
    fragments = [
        "a",
        "_",
        "@",
        "b.c",
        ".",
        ".",
        "1",
        "0255.",
        "256",
        "1.2.3",
        " ",
        "-",
        "+1",
        "(",
    ]
    fragments += ["é", "4111", "1111", "4111111111111111", "555-0143"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(2000)]
    texts += EDGE_CASE_TEXTS
    detected_spans = evaluate_column(spark, texts, find_pii_spans("text", detector))
    rule_spans = [
        [span[:3] for span in spans if span.kind in PII_PATTERNS]
        for spans in detected_spans
    ]
    assert rule_spans == [brute_force.matches(text, PII_PATTERNS) for text in texts]


def test_redacts_pii_based_on_format_and_context(spark, detector):
    texts = [*REDACTION_CASES, *NON_PII_TEXTS, *EDGE_CASE_TEXTS]
    expected = [*REDACTION_CASES.values(), *NON_PII_TEXTS, *EDGE_CASE_TEXTS]
    assert evaluate_column(spark, texts, redact_pii("text", detector)) == expected


def test_redacts_pii_at_end_of_long_texts(spark, detector):
    bodies = [
        generate_text(1, 200_000),
        "a" * 1_000_000,
        "7" * 1_000_000,
        "7" * 9000 + ".1.1.1",
    ]
    texts = [f"{body} x@example.org" for body in bodies]
    redacted = evaluate_column(spark, texts, redact_pii("text", detector))
    assert redacted == [f"{body} [EMAIL]" for body in bodies]


def test_high_precision_and_recall_on_held_out_sentences(spark, detector):
    held_out_df = generate_labelled_sentences(spark, 2000, seed=99)
    rows = held_out_df.select("spans", find_pii_spans("text", detector)).collect()
    labelled, predicted = (
        {
            (row_idx, pos)
            for row_idx, spans in enumerate(column)
            for s in spans
            for pos in range(s.start, s.end)
        }
        for column in zip(*rows)
    )
    assert len(labelled & predicted) >= 0.96 * max(len(labelled), len(predicted))


def test_empty_input_is_accepted_for_detection_but_not_training(spark, detector):
    assert evaluate_column(spark, [], find_pii_spans("text", detector)) == []
    with pytest.raises(ValueError):
        train_detector(generate_labelled_sentences(spark, 0))


def test_boosted_trees_learn_feature_interactions():
    features = np.random.default_rng(1).integers(0, 8, (500, 4))
    labels = (features[:, 0] > 2) != (features[:, 3] > 4)
    assert (
        (predict_margins(fit_boosted_trees(features, labels, 20, 3), features) > 0)
        == labels
    ).all()


def test_calibration_recovers_slope_and_intercept():
    rng = np.random.default_rng(1)
    scores = rng.normal(size=20_000)
    calibration = fit_calibration(
        scores, rng.random(len(scores)) < sigmoid(2 * scores - 1)
    )
    assert (calibration.slope, calibration.intercept) == pytest.approx((2, -1), abs=0.1)


def test_pii_report_matches_brute_force_and_includes_all_rule_based_spans(
    spark, sample_dir
):
    report = {
        row.doc_id: row for row in personal_data_report(spark, sample_dir).collect()
    }
    for doc_id, text in load_sample_texts(sample_dir).items():
        spans = [
            ":".join(map(str, span)) for span in brute_force.matches(text, PII_PATTERNS)
        ]
        counts = [sum(span.startswith(kind) for span in spans) for kind in PII_PATTERNS]
        assert report[doc_id][1:6] == (*counts, brute_force.sha256(",".join(spans)))
        assert set(spans) <= set(report[doc_id].spans.split(","))
        assert not report[doc_id].spans or any(map(str.isdigit, text))
