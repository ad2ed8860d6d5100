import os
import random
import struct
from itertools import pairwise, product
from pathlib import Path

import pytest
import sentencepiece

from landfall.llm.piece_model import load_piece_model
from landfall.llm.pieces import PrefixTable, decode, encode
from landfall.llm.queries import TOKENIZER_FILE, load_production_tokenizer, token_report
from tests.llm.brute_force import sha256
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    evaluate_column,
    generate_text,
    load_sample_texts,
)


@pytest.fixture(scope="module")
def model():
    return load_production_tokenizer()


@pytest.fixture(scope="module")
def model_file():
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library(model_file):
    return sentencepiece.SentencePieceProcessor(model_file=str(model_file))


def merged(word, scores):
    parts = list(word)
    while True:
        pairs = enumerate(map("".join, pairwise(parts)))
        candidates = [(-scores[piece], pos) for pos, piece in pairs if piece in scores]
        if not candidates:
            return parts
        _, pos = min(candidates)
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]


@pytest.mark.parametrize("seed", range(20))
def test_prefix_table_matches_naive_bpe_with_tied_and_unordered_scores(seed):
    rng = random.Random(seed)
    all_pieces = [
        "".join(letters) for n in range(2, 6) for letters in product("ab", repeat=n)
    ]
    scores = {piece: rng.randrange(6) for piece in rng.sample(all_pieces, 35)}
    table = PrefixTable(scores)
    for word in ("".join(rng.choices("ab", k=rng.randrange(30))) for _ in range(100)):
        assert table.split(word) == merged(word, scores)


def test_encode_matches_sentencepiece(spark, model, library):
    rng = random.Random(1)
    vocabulary = list(model.ids)
    texts = ["".join(rng.choices(vocabulary, k=rng.randrange(30))) for _ in range(1000)]
    edge_case_fragments = [*"  ▁\n\ta🦩\x00\ufffd7", "   ", "the", "<s>", "<0x41>"]
    texts += [
        "".join(rng.choices(edge_case_fragments, k=rng.randrange(40)))
        for _ in range(1000)
    ]
    texts += [" " * n + "x" for n in range(70)] + [
        *EDGE_CASE_TEXTS,
        generate_text(1, 50_000),
        "ab" * 100_000,
    ]
    expected = library.encode(
        [text or "" for text in texts], add_bos=True, add_eos=True
    )
    assert evaluate_column(spark, texts, encode("text", model)) == expected


def test_decode_matches_sentencepiece_on_random_ids(spark, model, library):
    rng = random.Random(2)
    candidate_ids = [0, 1, 2, *(model.ids[piece] for piece in (" ", "  ", " the", "a"))]
    candidate_ids += [model.byte_ids[byte] for byte in "é梦 ".encode()]
    sequences = [rng.choices(candidate_ids, k=rng.randrange(7)) for _ in range(3000)]
    df = spark.createDataFrame(
        [(ids,) for ids in [*sequences, None, [None]]], "ids array<int>"
    )
    decoded = [row[0] for row in df.select(decode("ids", model)).collect()]
    assert decoded == [library.decode(ids) for ids in sequences] + ["", ""]


def test_encode_decode_round_trip(spark, model):
    round_trip = decode(encode("text", model, with_ends=False), model)
    assert evaluate_column(spark, EDGE_CASE_TEXTS, round_trip) == [
        text or "" for text in EDGE_CASE_TEXTS
    ]
    assert evaluate_column(spark, [], round_trip) == []


def test_rejects_non_bpe_model(model_file, tmp_path):
    # Append a handcrafted trainer spec that sets the model type to unigram.
    (tmp_path / "other.model").write_bytes(
        model_file.read_bytes() + b"\x12\x02\x18\x01"
    )
    with pytest.raises(ValueError, match="byte-pair"):
        load_piece_model(tmp_path / "other.model")


def test_token_report_matches_sentencepiece(spark, sample_dir, library):
    expected = {}
    for doc_id, text in load_sample_texts(sample_dir).items():
        ids = library.encode(text, add_bos=True, add_eos=True)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        expected[doc_id] = len(ids), sha256(packed), sha256(library.decode(ids))
    assert collect_by_id(token_report(spark, sample_dir)) == expected
