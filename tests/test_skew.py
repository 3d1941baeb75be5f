"""Data skew tests: a hot key holding a third of all rows must be spread across tasks."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, spark_partition_id, udf

from tests.support import row_multiset, track_spark_jobs, physical_plan, settings
from tripleframe.operators.joins import (
    size_aware_join,
    many_to_many_join,
    splittable_join,
)
from tripleframe.operators.ordering import add_row_number

# Scale down Spark's thresholds so that a small table behaves like a large one.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
}


@pytest.fixture
def skewed(spark):
    df = spark.range(0, 30_000, 1, 8)
    return df.selectExpr(
        "if(id % 3 = 0, 'hot', string(id)) key", "id", "md5(string(id)) text"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_aqe_splits_skewed_join_between_aggregations_on_join_key(spark, skewed, how):
    with settings(spark, LARGE_TABLE_CONF):
        joined_df = splittable_join(skewed, skewed.groupBy("key").count(), ["key"], how)
        result_df = joined_df.groupBy("key").agg(
            count("*"), *map(F.max, joined_df.columns)
        )
        assert sum(row[1] for row in result_df.collect()) == 30_000
    assert "skew=true" in physical_plan(result_df)


def test_mismatched_join_key_types_raise_type_error(spark):
    with pytest.raises(TypeError, match="same type"):
        splittable_join(
            spark.range(3), spark.range(3).selectExpr("int(id) AS id"), ["id"]
        )


def test_high_fanout_key_is_spread_across_partitions_despite_duplicate_rows(spark):
    left_df = spark.range(400).selectExpr(
        "nullif(if(id < 300, 0, id), 399) AS key", "id"
    )
    right_df = left_df.selectExpr("key", "'copy' AS text")
    with settings(spark, LARGE_TABLE_CONF):
        joined_df = many_to_many_join(left_df, right_df, ["key"], block_size=10)
        assert row_multiset(joined_df) == row_multiset(left_df.join(right_df, "key"))
        assert (
            max(row_multiset(joined_df.select(spark_partition_id())).values())
            < 300 * 300 / 4
        )


def test_join_parent_is_evaluated_once(spark):
    call_count = spark.sparkContext.accumulator(0)
    counting_udf = udf(
        lambda value: call_count.add(1) or value % 2, "long"
    ).asNondeterministic()
    parent_df = spark.range(600).select(counting_udf("id").alias("id"))
    joined_df = many_to_many_join(spark.range(2), parent_df, ["id"])
    assert joined_df.count() == 600 and call_count.value == 600


def test_join_parent_with_non_key_columns_is_evaluated_once(spark):
    call_count = spark.sparkContext.accumulator(0)
    counting_udf = udf(
        lambda value: call_count.add(1) or min(value, 100), "long"
    ).asNondeterministic()
    parent_df = spark.range(600).select(
        counting_udf("id").alias("id"), expr("map(id, id) AS more")
    )
    joined_df = many_to_many_join(spark.range(200), parent_df, ["id"])
    assert len(joined_df.collect()) == 600 and call_count.value == 600


def test_join_is_lazy_and_small_parent_avoids_sort_merge_join(spark, skewed):
    parent_df = spark.range(100).selectExpr(
        "if(id = 0, 'hot', string(id)) AS key", "id AS parent"
    )
    with track_spark_jobs(spark) as started_jobs:
        joined_df = many_to_many_join(skewed, parent_df, ["key"])
    assert not started_jobs and len(joined_df.collect()) == 10_066
    final_plan = physical_plan(joined_df).partition("== Initial Plan ==")[0]
    assert "Union" not in final_plan and "SortMergeJoin" not in final_plan


@pytest.mark.parametrize(
    "limits",
    [{}, LARGE_TABLE_CONF, {"spark.sql.files.maxPartitionBytes": "1k"}],
    ids=len,
)
def test_size_aware_join_spreads_output_and_skips_hot_key_detection_only_for_small_inputs(
    spark, limits
):
    left_df = spark.range(0, 400, 1, 1).selectExpr(
        "nullif(if(id < 300, 0, id), 399) AS key", "id"
    )
    right_df = spark.range(3000).selectExpr("if(id < 2700, 0, id - 2600) AS key")
    with settings(spark, limits):
        with track_spark_jobs(spark) as started_jobs:
            joined_df = size_aware_join(left_df, right_df, ["key"])
        assert not started_jobs and ("_crowded" in physical_plan(joined_df)) == bool(
            limits
        )
        actual_df, expected_df = (
            df.groupBy("id").count()
            for df in (joined_df, left_df.join(right_df, "key"))
        )
        assert row_multiset(actual_df) == row_multiset(expected_df)
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < sum(partition_sizes) / 2


def test_add_row_number_spreads_hot_key_across_partitions(spark, skewed):
    with settings(spark, LARGE_TABLE_CONF):
        numbered_df = add_row_number(skewed, "key", [desc("id")], "place")
        assert row_multiset(numbered_df.select("id", "place")) == row_multiset(
            (n, 10_000 - n // 3 if n % 3 == 0 else 1) for n in range(30_000)
        )
    partition_ids_df = (
        spark.read.parquet(*numbered_df.inputFiles())
        .filter("key = 'hot'")
        .select("_piece")
    )
    assert partition_ids_df.distinct().count() > 4
