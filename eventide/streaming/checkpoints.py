"""Checkpoint folders: copying a stopped query's checkpoint, reading its state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def copy_checkpoint(spark: SparkSession, source: str, target: str) -> None:
    """Copy a stopped query's checkpoint folder (offsets, commits, state) to ``target``.

    Uses the Hadoop file system API, so both paths may be on a distributed
    file system. The query resumed from the copy must keep the same sources,
    stateful operators, grouping keys and shuffle partition count.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    src = jvm.org.apache.hadoop.fs.Path(source)
    dst = jvm.org.apache.hadoop.fs.Path(target)
    jvm.org.apache.hadoop.fs.FileUtil.copy(src.getFileSystem(conf), src, dst.getFileSystem(conf), dst,
                                           False, conf)


def read_state(spark: SparkSession, checkpoint: str, operator_id: int = 0) -> DataFrame:
    """The key and value rows held by a stateful operator at the last commit."""
    return (spark.read.format("statestore").option("operatorId", operator_id)
            .load(checkpoint))
