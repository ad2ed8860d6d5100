import random
from itertools import combinations

import numpy as np
import pytest

from landfall.llm import near_duplicates
from landfall.llm.arrays import lengths_to_offsets
from landfall.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from landfall.llm.queries import near_duplicate_report
from landfall.llm.sketches import ShingleSets, compute_blocking_keys, build_bit_sketches
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    apply_random_edits,
    keeps_clashing_columns,
    generate_text,
    load_sample_texts,
    with_conflicting_columns,
)


@pytest.mark.parametrize("percent", [70, 75, 90, 100])
@pytest.mark.parametrize("hash_bits", [64, 60])
def test_sketches_have_no_false_negatives_at_similarity_threshold(percent, hash_bits):
    """Using fewer hash bits simulates severe hash skew, with all shingles in a few blocks."""
    rng = np.random.default_rng(percent)
    for union_size in [*range(1, 200), *rng.integers(200, 3000, 100)]:
        hashes = rng.integers(0, 2**hash_bits, union_size, np.uint64)
        n_different = union_size * (100 - percent) // 100
        n_right_only = rng.choice([0, n_different // 2, rng.integers(n_different + 1)])
        pair = [
            np.sort(hashes[n_right_only:]),
            np.sort(hashes[: union_size - n_different + n_right_only]),
        ]
        shingle_sets = ShingleSets(
            np.concatenate(pair),
            lengths_to_offsets([len(shingles) for shingles in pair]),
        )

        blocking = compute_blocking_keys(shingle_sets, percent)
        is_shared = np.isin(
            blocking.keys,
            np.intersect1d(*(blocking.keys[blocking.sets == n] for n in (0, 1))),
        )
        in_band = blocking.bands == (min(map(len, pair)) - 1).bit_length()
        assert (is_shared & in_band).sum() // 2 >= blocking.needed[in_band].max()
        assert (
            np.bitwise_count(np.bitwise_xor(*build_bit_sketches(shingle_sets))).sum()
            <= n_different
        )


def test_groups_match_brute_force(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CELL_MEMBERS", 16)
    rng = random.Random(1)
    passage = generate_text(1, 70)
    words = generate_text(2, 400).split()
    texts = [
        apply_random_edits(generate_text(3, 130), seed, seed % 7) for seed in range(120)
    ]
    texts += [f"{passage} {generate_text(seed, seed % 30)}" for seed in range(100, 220)]
    texts += [" ".join(words[start : start + 74]) for start in range(0, 300, 10)]
    texts += [generate_text(4, n) for n in (7, 8, 52, 68, 90)]
    texts += [generate_text(seed, 60) for seed in range(300, 330)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Few Words",
        "few  words",
        "ÉA",
        "éa",
        "few words more",
    ]
    texts += [
        generate_text(5, 30_000),
        apply_random_edits(generate_text(5, 30_000), 1, 500),
    ]
    rng.shuffle(texts)
    actual = collect_by_id(find_near_duplicate_groups(documents(spark, texts)))
    assert actual == brute_force.near_duplicates(dict(enumerate(texts)))


def test_supports_custom_shingle_length_and_threshold(spark):
    texts = [
        apply_random_edits(generate_text(seed % 5, 40), seed, seed % 4)
        for seed in range(60)
    ]
    actual = collect_by_id(
        find_near_duplicate_groups(documents(spark, texts), SimilarityConfig(2, 90))
    )
    assert actual == brute_force.near_duplicates(dict(enumerate(texts)), 2, 90)


def test_similarity_join_returns_each_distinct_pair_once(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CELL_MEMBERS", 16)
    texts = [
        apply_random_edits(generate_text(seed % 2, 126 + seed % 13), seed, seed % 3)
        for seed in range(90)
    ]
    texts += [texts[0].upper(), None, ""]
    sets = [frozenset(brute_force.shingles(text)) for text in texts]
    canonical_ids = sorted({sets.index(shingles) for shingles in sets if shingles})
    expected = [
        (sets.index(shingles), i, 1.0)
        for i, shingles in enumerate(sets)
        if shingles and i not in canonical_ids
    ]
    for left, right in combinations(canonical_ids, 2):
        if (
            jaccard := len(sets[left] & sets[right]) / len(sets[left] | sets[right])
        ) >= 0.75:
            expected.append((left, right, jaccard))
    assert sorted(find_similar_pairs(documents(spark, texts)).collect()) == sorted(
        expected
    )


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(1, 100)
    other_text = generate_text(2, 100)
    rows = [
        (9, text),
        (3, apply_random_edits(text, 1, 1)),
        (3, apply_random_edits(text, 1, 1)),
        (3, other_text),
        (None, other_text),
    ]
    rows += [(4, None), (5, None), (6, "")]
    deduped_rows = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert sorted(row.doc_id for row in deduped_rows) == [3, 3, 4, 5, 6]
    assert other_text in [row.text for row in deduped_rows] and all(
        map(keeps_clashing_columns, deduped_rows)
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_rejects_threshold_too_low_for_sketches():
    with pytest.raises(ValueError):
        SimilarityConfig(percent=50)


def test_near_duplicate_report_matches_brute_force(spark, sample_dir):
    expected = brute_force.near_duplicates(load_sample_texts(sample_dir))
    assert collect_by_id(near_duplicate_report(spark, sample_dir)) == expected
