"""Join helpers for skewed keys and for rows that are too large to shuffle."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixledger.session import get_shuffle_partitions

# Rows are counted per hash bucket, which keeps the aggregation small regardless of key cardinality.
_KEY_BUCKETS = 2**16

# Several salted groups can hash to the same task, so each is sized at a fraction of a task's share of the rows.
_SALTS_PER_TASK_SHARE = 4

_MAX_PUSHDOWN_RANGES = 32

# 2**21 64-bit words cap the key filter at 32 MiB of data, regardless of the number of keys.
_BITMAP_WORDS = 2**21


def _find_skewed_buckets(df: DataFrame, bucket: Column) -> DataFrame:
    """Return the hash buckets with at least one task's share of the rows, and the number of ``_salts`` for each."""
    counts = df.groupBy(bucket.alias("_lot")).count()
    stats = counts.agg(
        F.sum("count").alias("total"),
        F.collect_list(F.struct("_lot", "count")).alias("lots"),
    )
    task_shares = F.floor(
        F.col("count") * get_shuffle_partitions(df.sparkSession) / F.col("total")
    )
    num_salts = (task_shares * _SALTS_PER_TASK_SHARE).cast("int").alias("_salts")
    return (
        stats.select("total", F.inline("lots"))
        .filter(task_shares > 0)
        .select("_lot", num_salts)
    )


def salted_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner- or left-join ``df``, whose join keys may be skewed, to a ``lookup`` table with few rows per key.

    Adaptive query execution cannot split a skewed partition when the other side comes directly from an aggregation,
    which is the usual case here. Instead, count rows per hash bucket and broadcast the skewed buckets (at most one
    per task). Only rows in those buckets are salted, and only the corresponding lookup rows are replicated.
    """
    bucket = F.pmod(F.xxhash64(*on), F.lit(_KEY_BUCKETS))
    skewed = F.broadcast(_find_skewed_buckets(df, bucket))
    num_salts = F.coalesce("_salts", F.lit(1))

    def with_salt(side: DataFrame, salt: Column) -> DataFrame:
        return (
            side.withColumn("_lot", bucket)
            .join(skewed, "_lot", "left")
            .select(*side.columns, salt.alias("_salt"))
        )

    salted = with_salt(df, F.pmod(F.spark_partition_id(), num_salts))
    replicated = with_salt(lookup, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def build_range_filter(column: str, bounds: DataFrame) -> Column:
    """Build a pushdown predicate on ``column`` that covers every ``low`` to ``high`` range in ``bounds``.

    Neighbouring ranges are merged to cap their number, so the predicate may also match values outside them.
    """
    grouped = (
        bounds.select("low", "high")
        .repartitionByRange(_MAX_PUSHDOWN_RANGES, "low")
        .groupBy(F.spark_partition_id())
    )
    ranges = sorted(grouped.agg(F.min("low"), F.max("high")).dropna().collect())
    return reduce(
        or_, (F.col(column).between(low, high) for _, low, high in ranges), F.lit(False)
    )


def prune_to_folders(objects: DataFrame, folders: DataFrame) -> DataFrame:
    """Prune the scan to key ranges covering ``folders``. The filter is approximate, so follow it with an exact join."""
    # "0" is the character after "/", so replacing the trailing slash gives an upper bound on the folder's keys.
    bounds = folders.select(
        F.col("folder").alias("low"),
        F.regexp_replace("folder", r"/\z", "0").alias("high"),
    )
    return objects.filter(build_range_filter("object_key", bounds))


def _probe_key_filter(
    df: DataFrame, keys: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    key_hash = F.xxhash64(*on)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(_BITMAP_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    is_set = (word_index == F.col("_word")) & (F.col("_bits").bitwiseAND(bit_mask) != 0)
    return df.join(F.broadcast(bitmap), is_set, how)


def prefilter_by_keys(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Drop nearly all rows whose join key is not in ``keys``, without shuffling ``df``. Matches are always kept.

    The keys are hashed into a fixed-size bitmap (a single-hash Bloom filter), which is safe to broadcast. Use this
    before expensive work on rows containing image bytes, then remove false positives with an exact join.
    """
    return _probe_key_filter(df, keys, on, "left_semi")


def flag_likely_matches(
    df: DataFrame, keys: DataFrame, on: Sequence[str], output_col: str
) -> DataFrame:
    """Add a boolean ``output_col`` marking the rows that ``prefilter_by_keys`` would keep."""
    return (
        _probe_key_filter(df, keys, on, "left")
        .withColumn(output_col, F.isnotnull("_bits"))
        .drop("_word", "_bits")
    )
