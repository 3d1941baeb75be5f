"""Skew-resistant joins that stay parallel when one key holds a large share of the rows."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    col,
    desc,
    expr,
    inline,
    lit,
    pmod,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
)

_KEY_HASH = "_key_hash"
# Hot keys beyond this limit hold too small a share of the rows to cause stragglers.
_MAX_HOT_KEYS = 2**16
# Bloom filter sizing: keys per 64-bit word, and a word limit that caps the filter at 8 MB.
_KEYS_PER_WORD = 4
_MAX_BLOOM_WORDS = 2**20
# A hash bucket is hot if it holds more than a quarter of the average row count per task.
_BUCKETS_PER_TASK = 64
_HOT_KEY_SHARE = 0.25


def splittable_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split skewed partitions.

    Spark splits a skewed partition only if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. An adjacent aggregation on the same keys breaks
    both conditions. Adding the key hash to the join keys restores them, and lets the sort compare
    an integer before IRIs with long common prefixes. A small side can still be broadcast.
    """
    for key in keys:
        if (
            len({side.schema[key].dataType.simpleString() for side in (left, right)})
            > 1
        ):
            raise TypeError(
                f"The key {key} needs the same type on both sides to hash alike"
            )
    key_hash = xxhash64(*keys).alias(_KEY_HASH)
    joined = left.select("*", key_hash).join(
        right.select("*", key_hash), [_KEY_HASH, *keys], how
    )
    return joined.drop(_KEY_HASH)


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], block_size: int = 256
) -> DataFrame:
    """Inner join with salting for keys whose few input rows fan out into many output rows.

    AQE sees only input sizes, so the plan itself detects hot keys (more than ``block_size`` right
    rows) and broadcasts their hashes. Their right rows are salted into blocks, and each left row is
    replicated to every block of its key. All other keys use an unsalted join.

    Building the DataFrame triggers no job. The right side is evaluated once, into an exchange that
    hot key detection and both joins reuse. Without hot keys, Spark eliminates the salted join
    before it reads any rows.
    """
    non_null_right = reduce(
        DataFrame.where, (col(key).isNotNull() for key in keys), right
    )
    # Pack the columns so that column pruning cannot give hot key detection a separate exchange.
    packed = non_null_right.select(array(struct("*")).alias("_row")).hint("rebalance")
    right = packed.select(inline("_row"))
    key_hash = xxhash64(*keys)
    hot_keys = broadcast(
        right.groupBy(key_hash.alias("_crowded"))
        .count()
        .filter(col("count") > block_size)
        .orderBy(desc("count"), "_crowded")
        .limit(_MAX_HOT_KEYS)
        .selectExpr(
            "_crowded",
            f"least(ceil(count / {block_size}), {_get_parallelism(left)}) AS _blocks",
        )
    )
    is_hot = key_hash == col("_crowded")
    unsalted_join = splittable_join(
        left.join(hot_keys, is_hot, "left_anti"), right, keys
    )

    all_salts = expr("explode(sequence(0, _blocks - 1))")
    replicated_left = left.join(hot_keys, is_hot).withColumn("_block", all_salts)
    # Round-robin salting spreads even duplicate rows, and is deterministic across task retries.
    salt = spark_partition_id() % col("_blocks")
    salted_right = repartition_for_compute(right.join(hot_keys, is_hot)).withColumn(
        "_block", salt
    )
    salted_keys = [*keys, "_crowded", "_blocks", "_block"]
    salted_join = repartition_for_compute(replicated_left, *salted_keys).join(
        repartition_for_compute(salted_right, *salted_keys), salted_keys
    )
    return unsalted_join.union(salted_join.drop("_crowded", "_blocks", "_block"))


def size_aware_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join like :func:`many_to_many_join`, but skip hot key detection for small inputs.

    If the right side is within the broadcast threshold and the left fits in one input partition, a
    round-robin repartition of the left spreads every key. A larger left side is never
    repartitioned this way.
    """
    sql_conf = left.sparkSession._jsparkSession.sessionState().conf()
    if (
        fits_single_partition(left)
        and estimate_size_bytes(right) <= sql_conf.autoBroadcastJoinThreshold()
    ):
        return repartition_for_compute(left).join(broadcast(right), list(keys))
    return many_to_many_join(left, right, keys)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job; very large if unknown."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_single_partition(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size fits in a single input partition."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(df) <= sql_conf.filesMaxPartitionBytes()


def repartition_for_compute(df: DataFrame, *keys: str, at_least: int = 1) -> DataFrame:
    """Repartition before compute-heavy work, using a fixed count that AQE will not coalesce."""
    return df.repartition(max(_get_parallelism(df), at_least), *keys)


def anti_join_large(stored_df: DataFrame, large_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of the table ``stored_df`` whose ``key`` does not occur in ``large_df``.

    A plain anti-join would always shuffle ``large_df``. Semi-joining first lets Spark broadcast
    the keys of ``stored_df`` instead, whenever that table is small enough.
    """
    matches = splittable_join(
        large_df.select(key), stored_df.select(key), [key], "left_semi"
    )
    return stored_df.join(matches.distinct(), key, "left_anti")


def split_by_bloom_filter(
    large_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], expected_keys: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``large_df`` into rows whose ``keys`` may be in ``lookup_df`` and definite non-matches.

    A broadcast Bloom filter, sized for ``expected_keys``, splits the rows without a shuffle, so only
    the first result needs an exact join. The filter size is capped: beyond a few million keys, the
    false positive rate rises. Matching is null-safe, and key types must be the same on both sides.
    """
    hash_expr = xxhash64(*keys).alias(_KEY_HASH)
    key_hash = col(_KEY_HASH)
    word_index = pmod(
        shiftright(key_hash, 24),
        lit(min(expected_keys // _KEYS_PER_WORD + 1, _MAX_BLOOM_WORDS)),
    )
    bit_offsets = (
        f"int(shiftright({_KEY_HASH}, {shift}) & 63)" for shift in range(0, 24, 6)
    )
    mask = reduce(
        Column.bitwiseOR, (expr(f"shiftleft(1L, {offset})") for offset in bit_offsets)
    )
    bloom_filter = (
        lookup_df.select(hash_expr)
        .groupBy(word_index.alias("_word"))
        .agg(bit_or(mask).alias("_bits"))
    )
    probed = large_df.select("*", hash_expr).join(
        broadcast(bloom_filter), word_index == col("_word"), "left"
    )
    might_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    temp_cols = (_KEY_HASH, *bloom_filter.columns)
    return probed.filter(might_match).drop(*temp_cols), probed.filter(
        ~might_match
    ).drop(*temp_cols)


def split_hot_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``keys`` may be hot enough to cause skew, and all other rows.

    Rows with equal keys (null-safe) stay together. A scan of the key columns counts rows per hash
    bucket, and the hot buckets are broadcast: at most four per task, regardless of row count.
    Building the DataFrames triggers no job. Without hot buckets, Spark reads no rows for the first.
    """
    num_tasks = _get_parallelism(df)
    bucket = pmod(xxhash64(*keys), lit(num_tasks * _BUCKETS_PER_TASK))
    counts = df.groupBy(bucket.alias("_bucket")).count()
    threshold = counts.agg(F.sum("count") * _HOT_KEY_SHARE / num_tasks).scalar()
    hot_buckets = broadcast(counts.filter(col("count") > threshold).select("_bucket"))
    # Plain equality would push a null filter into the count aggregation and prevent its reuse.
    is_hot = bucket.eqNullSafe(col("_bucket"))
    return df.join(hot_buckets, is_hot, "left_semi"), df.join(
        hot_buckets, is_hot, "left_anti"
    )


def _get_parallelism(df: DataFrame) -> int:
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)
