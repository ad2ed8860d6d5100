"""Join strategies for skewed keys and tables with large payloads."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.runtime.sizes import (
    ROW_OVERHEAD_BYTES,
    SLOT_BYTES,
    Measured,
    measured_checkpoint,
)

# Maximum broadcast size, in measured bytes. A negative value disables broadcasting.
BROADCAST_LIMIT_KEY = "spark.landfall.broadcastLimit"
_DEFAULT_BROADCAST_LIMIT = 64 * 2**20

_ID_BYTES = ROW_OVERHEAD_BYTES + SLOT_BYTES

# A salted join uses several buckets per task so that hashing balances the load.
_BUCKETS_PER_PARTITION = 4
_MIN_BUCKETS = 1024


def lookup(
    rows: DataFrame,
    table: DataFrame | Measured,
    on: Sequence[str],
    *,
    spread_by: Sequence[Column | str],
    how: str = "left",
) -> DataFrame:
    """Join ``rows``, which may be skewed, to a lookup ``table`` with one row per key.

    The table is checkpointed and measured, unless the caller has done so. A small table is
    broadcast to avoid shuffling ``rows``; otherwise this falls back to :func:`salted_join`.
    """
    table = measured_checkpoint(table)
    if fits_broadcast(table):
        return rows.join(F.broadcast(table.rows), list(on), how)
    return salted_join(rows, table.rows, on, spread_by=spread_by, how=how)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    *,
    spread_by: Sequence[Column | str],
    how: str = "left",
) -> DataFrame:
    """Run a shuffle join that spreads hot keys across tasks, salting on a hash of ``spread_by``.

    Each hot key gets salts in proportion to its share of ``rows``, and its row in ``table`` is
    replicated per salt. All other keys have a single salt and cost the same as in a plain join.
    """
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_salts = salts_per_key(
        rows, on, max(_MIN_BUCKETS, _BUCKETS_PER_PARTITION * n_partitions)
    )
    salted = rows.withColumn("_salt", F.pmod(F.hash(*spread_by), n_salts))
    replicated = table.withColumn(
        "_salt", F.explode_outer(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def salts_per_key(rows: DataFrame, on: Sequence[str], n_buckets: int) -> Column:
    """Return how many of ``n_buckets`` equal buckets each key fills, rounded up to a power of two.

    Only key hashes are counted. Fewer than ``n_buckets`` keys can fill more than one bucket,
    which bounds the data collected to the driver.
    """
    if n_buckets <= 1:
        return F.lit(1)
    key = F.xxhash64(*on)
    counts = rows.groupBy(key.alias("key")).count()
    load = F.col("count") * n_buckets / counts.select(F.sum("count")).scalar()
    hot_keys = counts.where((load > 1) & (F.col("count") > 1)).select(
        "key", F.ceil(F.log2(load))
    )
    hashes_by_power = defaultdict(list)
    for key_hash, power in hot_keys.collect():
        hashes_by_power[power].append(key_hash)
    cases = [
        F.when(key.isin(hashes), 2**power) for power, hashes in hashes_by_power.items()
    ]
    return F.coalesce(*cases, F.lit(1))


def prefilter_by_keys(
    history: DataFrame, batch: Measured, on: Sequence[str]
) -> DataFrame:
    """Prefilter ``history`` to approximately the keys in ``batch`` before any shuffle.

    An incremental run then scans its history but shuffles only what it needs. Keys are broadcast
    as hashes, and the filter is skipped if there are too many, so this never replaces the join.
    """
    if batch.n_rows * _ID_BYTES > _get_broadcast_limit(history):
        return history
    hashes = batch.rows.select(F.xxhash64(*on).alias("_key"))
    return history.join(
        F.broadcast(hashes), F.xxhash64(*on) == F.col("_key"), "left_semi"
    )


def filter_by_ids(table: DataFrame, ids: DataFrame | Measured) -> DataFrame:
    """Filter a large table to rows whose unique numeric id is in the single column of ``ids``.

    Selecting ids on narrow columns before fetching rows keeps bodies out of the shuffle. Ids
    follow arrival order, so a range filter lets incremental runs skip processed data. An id list
    too large to broadcast usually fits as a bitmap; the table is shuffled only if neither fits.
    """
    if isinstance(ids, DataFrame):
        ids = measured_checkpoint(ids, range_of=ids.columns[0])
    [id_col] = ids.rows.columns
    pruned, is_exact = _prefilter_by_ids(table, ids, id_col)
    return (
        pruned
        if is_exact
        else pruned.join(ids.rows.hint("shuffle_hash"), id_col, "left_semi")
    )


def join_by_id(table: DataFrame, other: Measured, id_col: str) -> DataFrame:
    """Filter like :func:`filter_by_ids`, but use an inner join to add the columns of ``other``."""
    if fits_broadcast(other):
        return _filter_by_id_range(table, other, id_col).join(
            F.broadcast(other.rows), id_col
        )
    pruned, _ = _prefilter_by_ids(table, other.select(id_col), id_col)
    return pruned.join(other.rows.hint("shuffle_hash"), id_col)


def hint_build_side(table: Measured) -> DataFrame:
    """Mark a table without key skew as the build side of a hash join with a larger table.

    Uses a broadcast join if the table fits and a shuffle hash join otherwise, so the larger side
    is never sorted.
    """
    return (
        F.broadcast(table.rows)
        if fits_broadcast(table)
        else table.rows.hint("shuffle_hash")
    )


def fits_broadcast(table: Measured) -> bool:
    """Return whether the table is within the broadcast limit."""
    return table.n_bytes <= _get_broadcast_limit(table.rows)


def _prefilter_by_ids(
    table: DataFrame, ids: Measured, id_col: str
) -> tuple[DataFrame, bool]:
    """Filter ``table`` by id without shuffling it. Return the result and whether it is exact."""
    in_range = _filter_by_id_range(table, ids, id_col)
    list_bytes = ids.n_rows * _ID_BYTES
    limit = _get_broadcast_limit(table)
    if list_bytes <= limit:
        return in_range.join(F.broadcast(ids.rows), id_col, "left_semi"), True

    if list_bytes // 64 <= limit:
        word = F.shiftright(id_col, 6)
        bit = F.expr(f"shiftleft(1L, int({id_col} & 63))")
        words = ids.rows.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits"))
        if fits_broadcast(bitmap := measured_checkpoint(words)):
            is_set = (word == F.col("_word")) & (bit.bitwiseAND(F.col("_bits")) != 0)
            return in_range.join(F.broadcast(bitmap.rows), is_set, "left_semi"), True
    return in_range, False


def _filter_by_id_range(table: DataFrame, ids: Measured, id_col: str) -> DataFrame:
    return table.where(F.col(id_col).between(ids.least, ids.greatest))


def _get_broadcast_limit(rows: DataFrame) -> int:
    return int(
        rows.sparkSession.conf.get(BROADCAST_LIMIT_KEY, str(_DEFAULT_BROADCAST_LIMIT))
    )
