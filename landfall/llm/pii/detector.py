"""PII detection using candidate generation and gradient-boosted trees.

Email and IPv4 addresses, valid card numbers and international phone numbers are always treated as
PII. For other kinds, broad patterns generate overlapping candidate spans, boosted trees score each
on its format and context, and per-kind thresholds tuned on held-out texts select what to redact.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.calibration import Calibration, fit_calibration
from landfall.llm.pii.boosting import Tree, fit_boosted_trees, predict_margins
from landfall.llm.pii.candidates import (
    HIGH_CONFIDENCE_GENERATORS,
    AMBIGUOUS_GENERATORS,
    features,
    generate_candidates,
)
from landfall.llm.pii.examples import generate_labelled_sentences
from landfall.llm.spans import Span, find_spans, redact_spans
from landfall.llm.texts import readable

_BLOCK_BYTES = 2**22

# Minimum intersection over union (IoU) with a labelled span for a candidate to count as positive.
_MIN_OVERLAP = 0.9
_HOLDOUT_MODULUS = 3

_EXAMPLE_SCHEMA = "kind string, features binary, is_personal boolean, held_out boolean"


@dataclass(frozen=True)
class PiiDetector:
    """A trained model. Call it with an Arrow array of texts to get the PII spans of each."""

    trees: list[Tree]
    calibration: Calibration
    thresholds: dict[str, float]

    def __call__(self, texts: pa.Array) -> list[list[Span]]:
        certain, selected = ([[] for _ in range(len(texts))] for _ in range(2))
        ambiguous, feature_bytes = [], bytearray()
        for row, text, span in generate_candidates(
            texts, HIGH_CONFIDENCE_GENERATORS + AMBIGUOUS_GENERATORS
        ):
            if span.kind in self.thresholds:
                ambiguous.append((row, span))
                feature_bytes.extend(features(text, span))
            else:
                certain[row].append(span)
        if ambiguous:
            scores = self.calibration(
                predict_margins(
                    self.trees, _to_feature_matrix(feature_bytes, len(ambiguous))
                )
            )
            for (row, span), score in zip(ambiguous, scores.tolist()):
                if score >= self.thresholds[span.kind]:
                    selected[row].append(span._replace(score=score))
        return list(map(_combine_spans, certain, selected))


def find_pii_spans(text: Column | str, detector: PiiDetector) -> Column:
    """Return all PII spans in a text as an array of (kind, start, end, score).

    Offsets are in code points. Spans are sorted by start, then by kind: email, ip, card, phone and
    the model-scored kinds. A null or empty text has no spans. Each row is scanned independently of
    other rows and columns.
    """
    return find_spans(text, detector, _BLOCK_BYTES)


def redact_pii(text: Column | str, detector: PiiDetector) -> Column:
    """Replace each PII span with a placeholder such as ``[EMAIL]``. Nulls are preserved."""
    return F.coalesce(redact_spans(text, detector, _BLOCK_BYTES), text)


def train_default_detector(spark: SparkSession) -> PiiDetector:
    """Train a detector on the package's built-in synthetic sentences."""
    return train_detector(generate_labelled_sentences(spark))


def train_detector(
    labelled: DataFrame,
    *,
    min_precision: float = 0.97,
    max_examples: int = 100_000,
    n_trees: int = 50,
    depth: int = 5,
) -> PiiDetector:
    """Train a detector on rows with a ``text`` and the ``spans`` (start, end) of all its PII.

    Spark labels the candidates in every text, and the trees are fitted on at most ``max_examples``
    of them, sampled by hash. A third of the texts is held out to calibrate the scores and to find
    the lowest threshold per kind that meets ``min_precision``. Null ``spans`` are treated as empty.
    Raises ``ValueError`` if the texts yield no training candidates.
    """
    held_out = F.pmod(F.xxhash64("text"), F.lit(_HOLDOUT_MODULUS)) == 0
    examples = (
        labelled.select(
            readable("text").alias("text"), "spans", held_out.alias("held_out")
        )
        .mapInArrow(_label_candidates, f"{_EXAMPLE_SCHEMA}, place string")
        .orderBy(F.xxhash64("place", "features"))
        .limit(max_examples)
        .toArrow()
    )
    kinds, is_pii, held_out = (
        examples[name].to_numpy() for name in ("kind", "is_personal", "held_out")
    )
    if held_out.all():
        raise ValueError("the labelled texts hold too few candidates to train on")
    feature_matrix = _to_feature_matrix(
        b"".join(examples["features"].to_pylist()), len(examples)
    )

    trees = fit_boosted_trees(
        feature_matrix[~held_out], is_pii[~held_out], n_trees, depth
    )
    kinds, is_pii, margins = (
        kinds[held_out],
        is_pii[held_out],
        predict_margins(trees, feature_matrix[held_out]),
    )
    calibration = fit_calibration(margins, is_pii)
    thresholds = {
        kind: _select_threshold(
            calibration(margins[kinds == kind]), is_pii[kinds == kind], min_precision
        )
        for kind in (generator.kind for generator in AMBIGUOUS_GENERATORS)
    }
    return PiiDetector(trees, calibration, thresholds)


def _label_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels, held_out = batch["spans"].to_pylist(), batch["held_out"].to_pylist()
        examples = [
            {
                "kind": span.kind,
                "features": bytes(features(text, span)),
                "is_personal": any(
                    _matches_label(span, label) for label in labels[row] or ()
                ),
                "held_out": held_out[row],
                "place": f"{len(text)}:{span.start}",
            }
            for row, text, span in generate_candidates(
                batch["text"], AMBIGUOUS_GENERATORS
            )
        ]
        if examples:
            yield pa.RecordBatch.from_pylist(examples)


def _matches_label(span: Span, label: dict) -> bool:
    starts = (span.start, label["start"])
    ends = (span.end, label["end"])
    return min(ends) - max(starts) >= _MIN_OVERLAP * (max(ends) - min(starts))


def _to_feature_matrix(feature_bytes: bytes | bytearray, n_rows: int) -> np.ndarray:
    return np.frombuffer(feature_bytes, np.uint8).reshape(n_rows, -1)


def _select_threshold(
    scores: np.ndarray, is_pii: np.ndarray, min_precision: float
) -> float:
    """Return the lowest threshold of at least 0.5 that meets ``min_precision``, or 1.0 if none does."""
    for threshold in np.arange(0.5, 1, 0.01).tolist():
        selected = is_pii[scores >= threshold]
        if selected.sum() >= min_precision * len(selected):
            return threshold
    return 1.0


def _combine_spans(certain: list[Span], selected: list[Span]) -> list[Span]:
    """Return all high-confidence spans, plus each selected span that extends past earlier spans."""
    selected.sort(key=lambda span: -span.end)
    tagged_spans = [(span, True) for span in certain] + [
        (span, False) for span in selected
    ]
    combined, max_end = [], 0
    for span, is_certain in sorted(tagged_spans, key=lambda entry: entry[0].start):
        if is_certain or span.end > max_end:
            combined.append(span)
            max_end = max(max_end, span.end)
    return combined
