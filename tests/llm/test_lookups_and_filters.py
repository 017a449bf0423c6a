from pyspark.sql.functions import (
    array,
    col,
    count_if,
    lit,
    size,
    spark_partition_id,
    when,
    xxhash64,
)

from spanmill.llm.bloom import BlockedBloomFilter, DuplicateBloomFilter
from spanmill.operators.lookups import Lookup
from tests.support import physical_plan


def test_small_lookup_uses_broadcast_join(spark):
    joined = Lookup.store(spark.range(5), ["id"]).join(
        spark.range(100), spread_by=["id"]
    )
    assert "BroadcastHashJoin" in physical_plan(joined)


def test_large_lookup_distributes_hot_key_across_partitions(
    spark, settings, no_broadcasts
):
    settings(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    )
    skewed_df = spark.range(30_000).withColumn(
        "key", when(col("id") % 3 == 0, -1).otherwise(col("id") % 1_000)
    )
    lookup = Lookup.store(skewed_df.groupBy("key").count(), ["key"], uses=col("count"))
    partition_sizes = [
        row[1]
        for row in lookup.join(skewed_df, spread_by=["id"])
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 2 * 30_000 / 16


def test_blocked_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = spark.range(40_000).select("id", col("id").cast("string").alias("key"))
    bloom = BlockedBloomFilter.build(keys.filter("id < 20000"), 20_000)
    candidates = keys.filter(size(bloom.possible_hits(array("key"))) > 0)
    true_positives, false_positives = candidates.agg(
        count_if(col("id") < 20_000), count_if(col("id") >= 20_000)
    ).first()
    assert true_positives == 20_000 and false_positives < 100


def test_duplicate_bloom_filter_detects_duplicates_within_and_across_partitions(spark):
    numbers = spark.range(0, 51_000, numPartitions=4).select(
        (col("id") % 50_000).alias("n")
    )
    numbers = numbers.union(spark.range(2, numPartitions=1).select(lit(-1))).withColumn(
        "hash", xxhash64("n")
    )
    candidates = numbers.filter(
        DuplicateBloomFilter.build(numbers, 51_002).may_repeat(col("hash"))
    )
    true_positives, false_positives = candidates.agg(
        count_if(col("n") < 1_000), count_if(col("n") >= 1_000)
    ).first()
    assert true_positives == 2_002 and false_positives < 1_500
