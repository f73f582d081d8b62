"""Topic sinks: tokens as unkeyed messages, word counts as keyed messages.

Spark's Kafka sink (which needs the Kafka connector on the classpath) takes
``topic``, ``key`` and ``value`` columns; delivery is at least once, so the
keyed count messages carry absolute counts that converge for a reader that
keeps the latest value per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.operators.tokens import tokenize


def token_messages(lines: DataFrame) -> DataFrame:
    """One unkeyed message per token: ``seq, pos, key (null), value``."""
    toks = tokenize(lines)
    return toks.select("seq", "pos", F.lit(None).cast("string").alias("key"), F.col("word").alias("value"))


def count_messages(counts: DataFrame, topic: str) -> DataFrame:
    """Keyed messages ``topic, key = word, value = count as decimal text``."""
    return counts.select(F.lit(topic).alias("topic"), F.col("word").alias("key"),
                         F.col("count").cast("string").alias("value"))


def publish(messages: DataFrame, bootstrap_servers: str, checkpoint: str | None = None,
            topic: str | None = None, output_mode: str = "append"):
    """Write ``key``/``value`` (and ``topic`` unless a fixed topic is given)."""
    cols = [c for c in ("topic", "key", "value") if c in messages.columns]
    out = messages.select(*cols)
    if messages.isStreaming:
        writer = (out.writeStream.format("kafka").outputMode(output_mode)
                  .option("kafka.bootstrap.servers", bootstrap_servers)
                  .option("checkpointLocation", checkpoint))
        if topic:
            writer = writer.option("topic", topic)
        return writer.start()
    writer = out.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
    if topic:
        writer = writer.option("topic", topic)
    writer.save()
    return None


def publish_counts_stream(counts: DataFrame, bootstrap_servers: str, topic: str,
                          checkpoint: str) -> StreamingQuery:
    """Publish every updated word count (``update`` mode) with a per-record topic."""
    return publish(count_messages(counts, topic), bootstrap_servers, checkpoint, output_mode="update")
