import random

import numpy as np
import pytest

from landfall.llm.decontamination import find_contamination, remove_contamination
from landfall.llm.fm_index import NO_SYMBOL, FmIndex
from landfall.llm.queries import contamination_report
from landfall.runtime.folders import HadoopFolder
from landfall.runtime.workspace import get_shared_root
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    keeps_clashing_columns,
    generate_text,
    load_sample_texts,
    read_table_rows,
    with_conflicting_columns,
)


def benchmark(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def collect_contamination(spark, texts, items, **options):
    result_df = find_contamination(
        documents(spark, texts), benchmark(spark, items), **options
    )
    return collect_by_id(
        result_df.select("doc_id", "contamination.*").drop("spans", "cleaned")
    )


@pytest.mark.parametrize("n_symbols", [1, 2, 7, 300])
@pytest.mark.parametrize("length", [1, 63, 64, 700])
def test_fm_index_finds_all_occurrences(n_symbols, length):
    rng = np.random.default_rng(length)
    text = rng.integers(1, n_symbols + 1, length)
    phrases = [tuple(rng.choice(text, rng.integers(1, 5))) for _ in range(40)]
    padded = np.array(
        [[NO_SYMBOL] * (4 - len(phrase)) + list(phrase) for phrase in phrases]
    )
    expected = [
        (phrase_idx, pos)
        for phrase_idx, phrase in enumerate(phrases)
        for pos, ngram in enumerate(brute_force.ngrams(text.tolist(), len(phrase)))
        if ngram == phrase
    ]
    assert sorted(zip(*FmIndex(text).occurrences(padded))) == expected


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 2000, "block_chars": 300}])
def test_contamination_matches_brute_force_across_shard_and_block_sizes(spark, sizes):
    rng = random.Random(1)

    def random_text(n_words):
        words = rng.choices(["a", "B", "b", "é", "É", "7"], k=n_words)
        return "".join(word + rng.choice([" ", ", ", "\n", "_"]) for word in words)

    texts = (
        [random_text(rng.randrange(40)) for _ in range(150)]
        + EDGE_CASE_TEXTS
        + [random_text(60_000)]
    )
    items = [(item_id, random_text(rng.randrange(3, 12))) for item_id in range(30)]
    items += [
        items[0],
        (1, random_text(6)),
        (None, "same same"),
        (40, None),
        (41, " ?! "),
        (42, "ONE"),
    ]
    expected = brute_force.contamination(dict(enumerate(texts)), items, window=5)
    assert collect_contamination(spark, texts, items, window=5, **sizes) == expected


def test_removes_contaminated_passages_and_preserves_clean_rows(spark):
    item = generate_text(1, 25)
    first = item.split()[:9]
    second = item.split()[9:18]
    texts = [
        f"Él dijo: {item.upper()}. Fin",
        item,
        " ".join(first),
        " ".join(second),
        None,
        "",
    ]
    df = documents(spark, [*enumerate(texts), (2, texts[2])])
    df = with_conflicting_columns(df, "contamination")
    cleaned_rows = remove_contamination(df, benchmark(spark, [item])).collect()
    assert [row.text for row in cleaned_rows] == [
        "Él dijo: [REMOVED]. Fin",
        *texts[2:],
        texts[2],
    ]
    assert all(
        keeps_clashing_columns(row) and row.contamination == "contamination"
        for row in cleaned_rows
    )


def test_multi_block_benchmark_persists_matches_without_document_text(
    spark, as_if_large
):
    items = [generate_text(seed, 20) for seed in range(4)]
    texts = [
        f"{items[0]} {generate_text(9, 100_000)} {items[1]} {items[3]}",
        *[items[2]] * 50,
        None,
    ]
    shared_dir = HadoopFolder(spark, get_shared_root(spark))
    bytes_before = shared_dir.n_bytes()
    expected = brute_force.contamination(dict(enumerate(texts)), list(enumerate(items)))
    assert collect_contamination(spark, texts, items, block_chars=1) == expected
    assert shared_dir.n_bytes() - bytes_before < len(texts[0]) / 10


def test_handles_empty_inputs(spark):
    assert collect_contamination(spark, [], ["an item"]) == {}
    assert collect_contamination(spark, ["two words", None], []) == {
        0: (2, 0, []),
        1: (0, 0, []),
    }


def test_contamination_report_matches_brute_force(spark, sample_dir):
    items = [tuple(row.values()) for row in read_table_rows(sample_dir, "benchmark")]
    expected = brute_force.contamination(load_sample_texts(sample_dir), items)
    assert collect_by_id(contamination_report(spark, sample_dir)) == {
        doc_id: (
            n_words,
            n_matched,
            len(item_ids),
            brute_force.sha256(",".join(item_ids)),
            n_matched > 0,
        )
        for doc_id, (n_words, n_matched, item_ids) in expected.items()
    }
