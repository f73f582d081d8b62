"""Idempotent upsert of per-station daily totals into a day-partitioned table.

Each batch of calls is aggregated to ``(sid, day)`` totals and merged into
the target: new keys are inserted, existing keys are increased. Every target
row records the ids of the batches already merged into it, so applying the
same batch again (after a failed run, say) changes nothing. Only the day
partitions a batch touches are read and rewritten, through dynamic partition
overwrite; the merged partitions are checkpointed first so the rewrite never
reads the files it replaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.calls import is_success
from eventide.functions.timeutil import epoch_day
from eventide.session import ensure_checkpoint_dir


def daily_totals(calls: DataFrame) -> DataFrame:
    """``sid, day, calls, success_seconds`` of a batch of calls."""
    rows = calls.select("sid", epoch_day(F.col("call_time")).alias("day"),
                        F.when(is_success(F.col("call_type")), F.col("duration")).alias("ok_seconds"))
    return rows.groupBy("sid", "day").agg(
        F.count(F.lit(1)).alias("calls"),
        F.coalesce(F.sum("ok_seconds"), F.lit(0)).cast("bigint").alias("success_seconds"))


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a table (a folder with at least one data entry)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return False
    return any(not st.getPath().getName().startswith(("_", ".")) for st in fs.listStatus(hpath))


def merge_daily_totals(spark: SparkSession, calls: DataFrame, target: str, batch_id: str) -> None:
    """Upsert one batch's totals into ``target`` (created when missing).

    A batch id that a row has seen changes nothing. Ids of the form
    ``stream:epoch`` replace the stream's earlier one, since only the last batch
    of a stream can be delivered again.
    """
    ensure_checkpoint_dir(spark)
    stream = batch_id.rpartition(":")[0]

    def earlier(batch):
        return ~F.startswith(batch, F.lit(f"{stream}:")) if stream else F.lit(True)

    new = daily_totals(calls).withColumn("batches", F.array(F.lit(batch_id)))
    if _exists(spark, target):
        # one value per calendar day, so that only the folders of these days are read
        days = [row.day for row in new.select("day").distinct().collect()]
        in_days = F.col("day").isin([day for day in days if day is not None])
        old = spark.read.parquet(target).where(in_days | F.col("day").isNull() if None in days else in_days)
        o, n = old.alias("o"), new.alias("n")
        joined = o.join(n, (F.col("o.sid") == F.col("n.sid")) & (F.col("o.day") == F.col("n.day")), "full_outer")
        applied = F.coalesce(F.array_contains(F.col("o.batches"), F.lit(batch_id)), F.lit(False))
        add = F.col("n.sid").isNotNull() & ~applied
        merged = joined.select(
            F.coalesce("o.sid", "n.sid").alias("sid"),
            F.coalesce("o.day", "n.day").alias("day"),
            (F.coalesce("o.calls", F.lit(0)) + F.when(add, F.col("n.calls")).otherwise(0)).alias("calls"),
            (F.coalesce("o.success_seconds", F.lit(0))
             + F.when(add, F.col("n.success_seconds")).otherwise(0)).alias("success_seconds"),
            F.when(add, F.concat(F.filter(F.coalesce("o.batches", F.array().cast("array<string>")), earlier), F.col("n.batches")))
            .otherwise(F.col("o.batches")).alias("batches"))
    else:
        merged = new
    merged = merged.checkpoint()
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(target))


def read_totals(spark: SparkSession, target: str) -> DataFrame:
    """The target table as ``sid, day, calls, success_seconds``."""
    return spark.read.parquet(target).select("sid", "day", "calls", "success_seconds")


def stream_daily_totals(calls: DataFrame, target: str, checkpoint: str, once: bool = False,
                        interval: str = "1 minute"):
    """Merge each micro-batch of a call stream into ``target``.

    The batch id is the query's id, which its checkpoint keeps, and the epoch, so a batch replayed after a failure
    is recognised and changes nothing: the table is exactly-once even though
    ``foreachBatch`` delivery is at least once.
    """
    def merge_batch(batch: DataFrame, epoch: int) -> None:
        stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        merge_daily_totals(batch.sparkSession, batch, target, f"{stream}:{epoch}")

    writer = calls.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=interval)
    return writer.start()
