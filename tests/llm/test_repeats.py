import os
import random

import numpy as np
import pytest

from landfall.llm import screening
from landfall.llm.queries import repeat_report
from landfall.llm.repeats import strip_repeats, find_repeats
from landfall.llm.suffix_array import build_lcp_array, build_suffix_array
from landfall.runtime.folders import HadoopFolder
from landfall.runtime.workspace import get_shared_root
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    apply_random_edits,
    fail_first_task_attempt,
    keeps_clashing_columns,
    generate_text,
    load_sample_texts,
    with_conflicting_columns,
)


def assert_matches_brute_force(spark, texts, window, **options):
    rows = find_repeats(documents(spark, texts), window=window, **options).collect()
    actual = {row.doc_id: (row.repeats.spans, row.repeats.kept) for row in rows}
    assert actual == brute_force.remove_repeated_spans(dict(enumerate(texts)), window)


@pytest.mark.parametrize(
    "alphabet", [b"a", b"ab", b"\x00\x01", b"\x00a\xff", bytes(range(256))]
)
@pytest.mark.parametrize("depth", [1, 5, 12, 400])
def test_suffix_array_is_sorted_and_lcp_array_is_correct(alphabet, depth):
    rng = random.Random(depth)
    for length in (1, 2, 3, 50, 300):
        data = bytes(rng.choices(alphabet, k=length))
        suffix_array = build_suffix_array(data, depth)
        prefixes = [
            data[start : start + depth].ljust(depth, b"\x00") for start in suffix_array
        ]
        assert sorted(suffix_array) == list(range(length)) and prefixes == sorted(
            prefixes
        )
        expected_lcp = [
            len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])
        ]
        assert build_lcp_array(data, suffix_array, depth).tolist() == [0, *expected_lcp]


def test_finds_repeats_in_duplicates_shared_passages_and_periodic_texts(spark):
    passage = generate_text(1, 60)
    long_text = generate_text(2, 40_000)
    texts = [
        f"{generate_text(seed, 30)} {passage} {generate_text(-seed, 30)}"
        for seed in range(10, 40)
    ]
    texts += (
        [apply_random_edits(texts[0], seed, 2) for seed in range(10)]
        + [texts[3]] * 3
        + EDGE_CASE_TEXTS
    )
    texts += ["x" * 100, "y" * 101, "é" * 300, "abc" * 34 + "a", "-" * 200_000]
    texts += [long_text, long_text[500:] + long_text]
    texts += [passage[:99], passage[:100], passage[:50], passage[50:120]]
    assert_matches_brute_force(spark, texts, window=100)


@pytest.mark.parametrize("window", [1, 14])
def test_splits_oversized_shards(spark, as_if_large, window):
    rng = random.Random(window)
    texts = ["".join(rng.choices("ab", k=rng.randrange(40))) for _ in range(60)]
    texts += [
        f"{generate_text(seed, 2)} hot phrase {generate_text(seed + 500, 2)}"
        for seed in range(150)
    ]
    assert_matches_brute_force(spark, texts, window, shard_bytes=8 * window)


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    text = generate_text(1, 40)
    other_text = generate_text(2, 40)
    df = documents(
        spark, [(5, text), (5, text), (5, other_text), (7, other_text), (None, text)]
    )
    rows = find_repeats(with_conflicting_columns(df, "repeats")).collect()
    assert len(rows) == 5 and all(map(keeps_clashing_columns, rows))
    assert all(
        row.repeats.kept == (row.text.encode() if row.doc_id == 5 else b"")
        for row in rows
    )


def test_strip_repeats_respects_utf8_character_boundaries(spark):
    passage = generate_text(1, 40)
    # In UTF-8, ä and Ĥ share their last byte, and é and è share their first byte.
    texts = [
        f"ä{passage}é",
        f"oneĤ{passage}ètwo Ĥ{passage}è!",
        passage,
        *EDGE_CASE_TEXTS,
    ]
    input_df = with_conflicting_columns(documents(spark, texts), "repeats")
    stripped_df = strip_repeats(input_df)
    rows = stripped_df.collect()
    expected = {0: texts[0], 1: "onetwo !", **dict(enumerate(EDGE_CASE_TEXTS, 3))}
    assert {row.doc_id: row.text for row in rows} == expected
    assert stripped_df.dtypes == input_df.dtypes and all(
        map(keeps_clashing_columns, rows)
    )


def test_task_retries_preserve_results_and_leave_no_staging_data(spark):
    texts = [
        apply_random_edits(generate_text(seed % 3, 80), seed, 1) for seed in range(12)
    ]
    shared_dir = HadoopFolder(spark, f"{get_shared_root(spark)}/landfall")
    rows = find_repeats(fail_first_task_attempt(documents(spark, texts))).collect()
    actual = {row.doc_id: (row.repeats.spans, row.repeats.kept) for row in rows}
    assert actual == brute_force.remove_repeated_spans(dict(enumerate(texts)), 100)
    assert shared_dir.last_match("staging-*") is None


def test_empty_input_returns_no_rows(spark):
    assert find_repeats(documents(spark, [])).collect() == []
    assert strip_repeats(documents(spark, [])).collect() == []


def test_multi_stage_screening_finds_all_duplicate_keys(spark, monkeypatch):
    monkeypatch.setattr(screening, "MAX_FAN_OUT", 3)

    def generate_entries(batch):
        ids = batch["id"].to_numpy()
        yield [np.where(ids % 3 == 0, -1, ids % 2000), ids]

    candidates_df = screening.find_duplicate_candidates(
        spark.range(0, 2400, 1, 4), generate_entries, ["id"], 2400
    )
    keys = [-1 if row_id % 3 == 0 else row_id % 2000 for row_id in range(2400)]
    expected = [row_id for row_id, key in enumerate(keys) if keys.count(key) > 1]
    assert sorted(row.id for row in candidates_df.collect()) == expected


def test_repeat_report_matches_brute_force(spark, sample_dir):
    texts = load_sample_texts(sample_dir)
    expected = {}
    for doc_id, (spans, kept_bytes) in brute_force.remove_repeated_spans(
        texts, 100
    ).items():
        n_bytes = len(texts[doc_id].encode())
        expected[doc_id] = (
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            brute_force.sha256(kept_bytes),
        )
    assert collect_by_id(repeat_report(spark, sample_dir)) == expected
