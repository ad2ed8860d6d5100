"""A distributed Bloom filter, represented as a table so it is built, stored and probed in parallel.

Each key sets its bits in a single 64-bit word. Building is a ``bit_or`` aggregation per word and
probing is one evenly distributed join, so no machine ever needs the whole filter.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.operators.joins import hint_build_side
from landfall.runtime.sizes import measure

# A word and its index take 16 bytes: 3.2 bytes per key, with a false positive rate below 1%.
_KEYS_PER_WORD = 5
_BITS_PER_KEY = 6
_SPARE_WORDS = 1024
_WORDS_PER_FILE = 2**20


def build_filter(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a Bloom filter over ``keys`` as ``(word_no, bits)`` rows, omitting all-zero words.

    The filter size is stored in the constant column ``n_words``.
    """
    n_words = df.count() // _KEYS_PER_WORD + _SPARE_WORDS
    return (
        df.groupBy(_word_index(keys, n_words).alias("word_no"))
        .agg(F.bit_or(_bit_mask(keys)).alias("bits"))
        .withColumn("n_words", F.lit(n_words).cast("long"))
        .coalesce(n_words // _WORDS_PER_FILE + 1)
    )


def probe_filter(
    df: DataFrame, keys: Sequence[str], bloom_filter: DataFrame, into: str
) -> DataFrame:
    """Add the boolean column ``into``, which is false only for keys definitely not in the filter."""
    measured = measure(bloom_filter, range_of="n_words")
    if not measured.n_rows:
        return df.withColumn(into, F.lit(False))
    hashed = df.withColumns(
        {"word_no": _word_index(keys, measured.greatest), "mask": _bit_mask(keys)}
    )
    words = hint_build_side(measured.select("word_no", "bits"))
    might_contain = F.col("bits").bitwiseAND(F.col("mask")).eqNullSafe(F.col("mask"))
    return hashed.join(words, "word_no", "left").select(
        *df.columns, might_contain.alias(into)
    )


def _word_index(keys: Sequence[str], n_words: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(n_words))


def _bit_mask(keys: Sequence[str]) -> Column:
    """Build the key's bit mask, taking each position from the next six bits of a second hash."""
    second_hash = F.xxhash64(F.xxhash64(*keys))
    one = F.lit(1).cast("long")
    positions = [
        F.shiftright(second_hash, 6 * i).bitwiseAND(63) for i in range(_BITS_PER_KEY)
    ]
    bits = [
        F.call_function("shiftleft", one, position.cast("int"))
        for position in positions
    ]
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
