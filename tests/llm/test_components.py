"""Tests for path compression on a skewed graph where one component contains most nodes."""

from __future__ import annotations

from pyspark.sql import functions as F

from parlane.llm.components import compress_paths


def test_path_compression_splits_skewed_root_across_tasks(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )
    links_df = spark.range(1, 60_001, numPartitions=12).selectExpr(
        "id AS node", "least(id - 1, 1) AS root"
    )
    compressed_pdf = (
        compress_paths(links_df).withColumn("task", F.spark_partition_id()).toPandas()
    )
    assert (
        len(compressed_pdf) == 60_000
        and set(compressed_pdf.root) == {0}
        and compressed_pdf.changed.sum() == 59_999
    )
    assert compressed_pdf.task.value_counts().max() <= 15_000
