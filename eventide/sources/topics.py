"""Message-topic records: Kafka-shaped frames to text.

The functions take a DataFrame with the Kafka source schema (``key``,
``value`` binary; ``topic``, ``partition``, ``offset``, ...), so they apply
equally to ``spark.readStream.format("kafka")`` output and to recorded topic
tables. A record fetched twice (same topic, partition and offset) is kept once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import utf8_text

# Text used for a missing key or value in key/value reads.
NULL_TEXT = "null"


def read_topic(spark: SparkSession, bootstrap_servers: str, topics: Sequence[str] | str,
               starting_offsets: str = "latest", streaming: bool = True, **options: str) -> DataFrame:
    """Subscribe to topics with Spark's Kafka source (needs the Kafka connector jar)."""
    topic_list = topics if isinstance(topics, str) else ",".join(topics)
    reader = spark.readStream if streaming else spark.read
    reader = (reader.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic_list).option("startingOffsets", starting_offsets))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()


def distinct_records(records: DataFrame) -> DataFrame:
    """One record per (topic, partition, offset); streams keep state for this."""
    return records.dropDuplicates(["topic", "partition", "offset"])


def topic_values(records: DataFrame, topic: str) -> DataFrame:
    """``partition, offset, value`` of one topic, values decoded as UTF-8."""
    rows = distinct_records(records.where(F.col("topic") == F.lit(topic)))
    return rows.select("partition", "offset", utf8_text(F.col("value")).alias("value"))


def topic_pairs(records: DataFrame) -> DataFrame:
    """``topic, partition, offset, key, value`` as text; a missing side becomes ``"null"``."""
    rows = distinct_records(records)
    return rows.select("topic", "partition", "offset",
                       F.coalesce(utf8_text(F.col("key")), F.lit(NULL_TEXT)).alias("key"),
                       F.coalesce(utf8_text(F.col("value")), F.lit(NULL_TEXT)).alias("value"))


def topic_word_counts(records: DataFrame, topic: str = "words") -> DataFrame:
    """Count words of a topic where each non-null message is one word."""
    words = topic_values(records, topic).where(F.col("value").isNotNull())
    return words.groupBy(F.col("value").alias("word")).agg(F.count(F.lit(1)).alias("count"))
