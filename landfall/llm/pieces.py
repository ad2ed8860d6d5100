"""SentencePiece byte-pair encoding (BPE) using a prefix table, and the matching decoder.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair is
*compatible*: encoding the pair in isolation yields the same two pieces (Berglund and van der Merwe,
2023). Every prefix of a word therefore has a unique last piece: the Aho-Corasick match ending there
that is compatible with the last piece of the preceding prefix. The table of last pieces is filled
left to right and backtracked from the end, in time linear in the word length. Each distinct word in
a block of texts is encoded once.
"""

from itertools import pairwise
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.llm.arrays import lengths_to_offsets
from landfall.llm.piece_model import SPACE_MARK, PieceModel
from landfall.llm.texts import (
    END,
    TextBlock,
    Words,
    to_list_array,
    map_texts,
    to_struct_array,
)

_BLOCK_BYTES = 2**22
_MAX_CACHED_PAIRS = 2**20

# SentencePiece decodes each invalid UTF-8 byte as U+FFFD.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")


def encode(text: Column | str, model: PieceModel, with_ends: bool = True) -> Column:
    """Encode the full text as an array of token ids, adding BOS and EOS ids by default.

    A null or empty text has no pieces. Strings such as ``<s>`` are treated as ordinary text. Each
    row is encoded independently of other rows and columns.
    """
    return map_texts(text, Encoder(model, with_ends), "array<int>", _BLOCK_BYTES)


def decode(ids: Column | str, model: PieceModel) -> Column:
    """Decode token ids to text. Null arrays and ids decode as empty; an invalid id fails the job."""
    decoder = Decoder(model)

    def apply(rows: pa.Array) -> pa.Array:
        return decoder(rows)

    return F.arrow_udf(apply, "string")(ids)


def round_trip(text: Column | str, model: PieceModel) -> Column:
    """Encode with BOS and EOS ids and decode again in a single Python UDF.

    Returns a struct of the ids ``packed`` as little-endian 32-bit integers (the token file format)
    and the ``decoded`` text.
    """
    encoder = Encoder(model, with_ends=True)
    decoder = Decoder(model)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = encoder(texts)
        packed = [row.values.to_numpy().astype("<u4").tobytes() for row in ids]
        return to_struct_array(
            packed=pa.array(packed, pa.binary()), decoded=decoder(ids)
        )

    return map_texts(
        text, encode_and_decode, "packed binary, decoded string", _BLOCK_BYTES
    )


class PrefixTable:
    """Splits words into the same pieces as score-ordered BPE, without running merges on each word."""

    def __init__(self, scores: dict[str, float]) -> None:
        self._scores = scores
        self._histories: dict[str, list[tuple[str, str, float]]] = {}
        # Each piece caches its compatibility results, keyed by the preceding piece.
        self._n_known_pairs = 0
        self._automaton = ahocorasick.Automaton()
        for piece in scores:
            if len(piece) > 1:
                self._automaton.add_word(piece, (piece, len(piece) - 1, {}))
        self._automaton.make_automaton()

    def split(self, word: str) -> list[str]:
        """Return a word's pieces in order. An unmerged character becomes its own piece."""
        # last_piece[n] is the last piece of word[:n]: one character if no longer one is compatible.
        last_piece, resolved_end = ["", *word], None
        for end, (piece, lookback, pair_cache) in self._automaton.iter(word):
            if end != resolved_end:
                is_compatible = pair_cache.get(last_piece[end - lookback])
                if is_compatible is None:
                    self._make_room()
                    previous = last_piece[end - lookback]
                    is_compatible = pair_cache[previous] = self._are_compatible(
                        previous, piece
                    )
                if is_compatible:
                    last_piece[end + 1], resolved_end = piece, end

        pieces, length = [], len(word)
        while length:
            pieces.append(last_piece[length])
            length -= len(last_piece[length])
        return pieces[::-1]

    def _make_room(self) -> None:
        self._n_known_pairs += 1
        if self._n_known_pairs % _MAX_CACHED_PAIRS == 0:
            for _, _, pair_cache in self._automaton.values():
                pair_cache.clear()

    def _are_compatible(self, left: str, right: str) -> bool:
        """Replay both pieces' merges in score order and check that none crosses their boundary."""
        right_steps = self._history(right)
        if right_steps[-1][0] != right:
            return False
        if not left:
            return True
        left_steps, i, j = self._history(left), 0, 0
        while True:
            (_, left_edge, left_score), (right_edge, _, right_score) = (
                left_steps[i],
                right_steps[j],
            )
            boundary_score = self._scores.get(left_edge + right_edge, -inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -inf:
                return True
            i, j = (i + 1, j) if left_score >= right_score else (i, j + 1)

    def _history(self, piece: str) -> list[tuple[str, str, float]]:
        """Return (first part, last part, next merge score) for each merge step of a piece."""
        if piece not in self._histories:
            steps, parts, best_score = [], list(piece), None
            while best_score != -inf:
                scores = [
                    self._scores.get(a + b, -inf) for a, b in zip(parts, parts[1:])
                ] + [-inf]
                best_score = max(scores)
                steps.append((parts[0], parts[-1], best_score))
                index = scores.index(best_score)
                parts[index : index + 2] = ["".join(parts[index : index + 2])]
            self._histories[piece] = steps
        return self._histories[piece]


class Encoder:
    """Callable that encodes an Arrow array of texts into lists of token ids."""

    def __init__(self, model: PieceModel, with_ends: bool) -> None:
        self._model = model
        self._table = PrefixTable(model.scores)
        self._with_ends = with_ends
        self._pieces_span_words = any(" " in piece.lstrip(" ") for piece in model.ids)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        words = self._words(TextBlock.of(self._normalised(texts)))
        dict_encoded = words.strings().dictionary_encode()
        ids_by_word = self._spelled(dict_encoded.dictionary).take(dict_encoded.indices)
        ids = ids_by_word.values.to_numpy()
        offsets = ids_by_word.offsets.to_numpy()[words.bounds]
        if self._with_ends:
            special_ids = np.tile(
                [self._model.begin_id, self._model.end_id], len(texts)
            )
            ids = np.insert(ids, np.repeat(offsets, 2)[1:-1], special_ids)
            offsets = offsets + 2 * np.arange(len(offsets))
        return to_list_array(ids, offsets)

    def _normalised(self, texts: pa.Array) -> pa.Array:
        prefix = " " if self._model.adds_space else ""
        normalized = [
            text and prefix + text.replace(SPACE_MARK, " ")
            for text in texts.to_pylist()
        ]
        return pa.array(normalized, pa.large_string())

    def _words(self, block: TextBlock) -> Words:
        """Split before each run of spaces, unless a vocabulary piece can span word boundaries."""
        is_space = block.is_any_of(b"" if self._pieces_span_words else b" ")
        is_boundary = np.append(is_space, True)
        is_boundary[1:] &= ~is_space
        is_boundary[block.bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        return Words(
            block.data,
            boundaries[:-1],
            boundaries[1:],
            np.searchsorted(boundaries, block.bounds),
        )

    def _spelled(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word. Words are encoded in sorted order for lookup locality."""
        order = pc.sort_indices(words)
        vocab = self._model.ids
        ids, offsets = [], [0]
        for word in words.take(order).to_numpy(zero_copy_only=False):
            for piece in self._table.split(word.removesuffix(END).decode()):
                if piece in vocab:
                    ids.append(vocab[piece])
                else:
                    ids += [self._model.byte_ids[byte] for byte in piece.encode()]
            offsets.append(len(ids))
        return to_list_array(np.array(ids, np.int32), np.array(offsets)).take(
            np.argsort(order)
        )


class Decoder:
    """Callable that decodes an Arrow array of token id lists into texts."""

    def __init__(self, model: PieceModel) -> None:
        self._surfaces = pa.array(model.surfaces, pa.large_binary())
        self._lengths = np.array([len(surface) for surface in model.surfaces])
        self._has_added_space = np.zeros(len(model.surfaces), bool)
        for piece, token_id in model.ids.items():
            self._has_added_space[token_id] = model.adds_space and piece.startswith(" ")

    def __call__(self, rows: pa.Array) -> pa.Array:
        texts = [
            self._text(row.values.drop_null()) if row.is_valid else "" for row in rows
        ]
        return pa.array(texts, pa.string())

    def _text(self, ids: pa.Array) -> str:
        surfaces = self._surfaces.take(ids)
        token_ids = ids.to_numpy()
        lengths = self._lengths[token_ids]
        if not lengths.any():
            return ""
        # Control tokens decode to nothing, but a multi-byte character cannot span one.
        start = int(self._has_added_space[token_ids[np.argmax(lengths > 0)]])
        boundaries = (
            lengths_to_offsets(lengths)[np.append(lengths == 0, True)]
            .clip(start)
            .tolist()
        )
        data = memoryview(surfaces.buffers()[2])
        return "".join(
            _decode_utf8(data[begin:end])
            for begin, end in pairwise([start, *boundaries])
        )


def _decode_utf8(data: memoryview) -> str:
    try:
        return str(data, "utf-8")
    except UnicodeDecodeError:
        return str(data, "utf-8", "surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )
