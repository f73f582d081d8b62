"""Streaming ingest of raw call lines and topic records into typed tables.

Valid calls go to a Parquet table partitioned by UTC hour, bad input to a
quarantine table. Each output is its own streaming query with a file sink:
the sink's commit log makes every micro-batch visible exactly once, so after
any number of stops and restarts the tables hold each valid line once.
"""

from __future__ import annotations

from bisect import bisect_right

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.calls import CALL_COLUMNS, parse_call_line
from eventide.functions.text import utf8_text
from eventide.functions.timeutil import MS_PER_HOUR, floor_to, timestamp_ms, utc_hour_bucket
from eventide.sources.tables import SCHEMAS, stream_files

# Declared schema of the hourly call table as written by the ingest.
CALL_TABLE_SCHEMA = ("seq bigint, sid string, call_out string, call_in string, call_type string, "
                     "call_time bigint, duration bigint, hour string")


def feed_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Raw call lines (``seq, line``) from Parquet files under ``path`` as a stream."""
    return stream_files(spark, path, SCHEMAS["call_feed"], files_per_trigger)


def _start(df: DataFrame, path: str, checkpoint: str, once: bool, partition_by=None) -> StreamingQuery:
    writer = (df.writeStream.format("parquet").option("path", path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="5 seconds")
    return writer.start()


def start_line_ingest(lines: DataFrame, table: str, quarantine: str, checkpoint_root: str,
                      once: bool = True) -> list[StreamingQuery]:
    """Parse a stream of ``seq, line`` into the hourly table and the quarantine."""
    parsed = lines.select("seq", "line", parse_call_line(F.col("line")).alias("p"))
    good = parsed.where("p.valid").select("seq", *[F.col(f"p.{c}").alias(c) for c in CALL_COLUMNS])
    good = good.withColumn("hour", utc_hour_bucket(F.col("call_time")))
    bad = parsed.where(~F.col("p.valid")).select("seq", "line")
    root = checkpoint_root.rstrip("/")
    return [_start(good, table, f"{root}/table", once, "hour"),
            _start(bad, quarantine, f"{root}/quarantine", once)]


def read_call_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(CALL_TABLE_SCHEMA).parquet(table)


# Offsets whose state is kept together.
OFFSET_BLOCK = 1 << 16


def _first_deliveries(key, batches, state):
    """Rows with offsets that were not seen before, which are kept as ranges."""
    starts, ends = map(list, state.get) if state.exists else ([], [])
    for rows in batches:
        fresh = []
        for offset in rows["offset"]:
            at = bisect_right(starts, offset) - 1
            new = at < 0 or ends[at] < offset
            fresh.append(new)
            if new:
                joins_left = at >= 0 and ends[at] == offset - 1
                joins_right = at + 1 < len(starts) and starts[at + 1] == offset + 1
                if joins_left and joins_right:
                    ends[at] = ends.pop(at + 1)
                    starts.pop(at + 1)
                elif joins_left:
                    ends[at] = offset
                elif joins_right:
                    starts[at + 1] = offset
                else:
                    starts.insert(at + 1, offset)
                    ends.insert(at + 1, offset)
        yield rows.loc[fresh, ["partition", "offset", "value"]]
    state.update(([int(s) for s in starts], [int(e) for e in ends]))


def topic_line_stream(records: DataFrame, topic: str = "call-lines") -> DataFrame:
    """``partition, offset, line`` of one topic from a stream of topic records.

    A record fetched again has the same partition and offset. On a stream the
    offsets seen are remembered as ranges, one small state per block of offsets,
    so neither a lagging partition nor a late repeat loses or doubles a record.
    """
    rows = records.where(F.col("topic") == F.lit(topic))
    if rows.isStreaming:
        rows = (rows.select("partition", "offset", "value", F.floor(F.col("offset") / OFFSET_BLOCK).alias("block"))
                .groupBy("partition", "block")
                .applyInPandasWithState(_first_deliveries, "partition int, offset bigint, value binary",
                                        "starts array<bigint>, ends array<bigint>", "append",
                                        GroupStateTimeout.NoTimeout))
    else:
        rows = rows.dropDuplicates(["topic", "partition", "offset"])
    return rows.select("partition", "offset", utf8_text(F.col("value")).alias("line"))


def start_topic_ingest(records: DataFrame, table: str, quarantine: str, checkpoint_root: str,
                       topic: str = "call-lines", once: bool = True) -> list[StreamingQuery]:
    """Parse a topic's call lines into a table, quarantining bad records."""
    lines = topic_line_stream(records, topic)
    parsed = lines.select("partition", "offset", "line", parse_call_line(F.col("line")).alias("p"))
    good = parsed.where("p.valid").select("partition", "offset",
                                          *[F.col(f"p.{c}").alias(c) for c in CALL_COLUMNS])
    bad = parsed.where(~F.col("p.valid")).select("partition", "offset", "line")
    root = checkpoint_root.rstrip("/")
    return [_start(good, table, f"{root}/table", once), _start(bad, quarantine, f"{root}/quarantine", once)]


def topic_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Recorded topic records (Kafka source schema) under ``path`` as a stream."""
    return stream_files(spark, path, SCHEMAS["topic_records"], files_per_trigger)


TOPIC_WORDS = "partition int, offset bigint, hour bigint, word string"


def start_topic_words(records: DataFrame, table: str, checkpoint: str, topic: str = "words", once: bool = True) -> StreamingQuery:
    """Append the words of a topic, one per message, to ``table`` with the UTC hour of the message."""
    words = records.where((F.col("topic") == topic) & F.col("value").isNotNull()).select(
        "partition", "offset", floor_to(timestamp_ms(F.col("timestamp")), MS_PER_HOUR).alias("hour"),
        utf8_text(F.col("value")).alias("word"))
    return _start(words, table, checkpoint, once)


def read_topic_words(spark: SparkSession, table: str) -> DataFrame:
    """``hour, word`` of every message once, also of those fetched twice."""
    return spark.read.schema(TOPIC_WORDS).parquet(table).dropDuplicates(["partition", "offset"]).select("hour", "word")
