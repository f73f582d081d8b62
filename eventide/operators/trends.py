"""Words that rise against the day before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.timeutil import MS_PER_HOUR


def trending(words: DataFrame, top: int = 10, hours_before: int = 24) -> DataFrame:
    """The ``top`` words of each hour by how much they rise.

    ``words`` has one row per use with ``hour`` (epoch ms) and ``word``. Gives
    ``hour, rank, word, count, before, score``: ``before`` counts the uses in
    the preceding ``hours_before`` hours, and ``score`` sets the hour's count
    against their hourly mean, each hour taken to have one use more. Ties go to
    the higher count, then to the smaller word.
    """
    hourly = words.groupBy("hour", "word").agg(F.count("*").alias("count"))
    earlier = Window.partitionBy("word").orderBy("hour").rangeBetween(-hours_before * MS_PER_HOUR, -1)
    scored = (hourly.withColumn("before", F.coalesce(F.sum("count").over(earlier), F.lit(0)))
              .withColumn("score", hours_before * F.col("count") / (F.col("before") + hours_before)))
    best = Window.partitionBy("hour").orderBy(F.desc("score"), F.desc("count"), "word")
    return (scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("hour", "rank", "word", "count", "before", "score"))
