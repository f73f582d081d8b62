"""What text files are about: their words, weighed by how few files hold them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.text import space_tokens


def word_weights(lines: DataFrame, file_col: str = "file", line_col: str = "line") -> DataFrame:
    """``file, word, count, files, weight`` for every word of every file.

    ``weight`` is count * ln(number of files / ``files`` that hold the word), so
    a word found in every file weighs nothing. Words are counted where the lines
    are read; only one row per file and word moves.
    """
    every = lines.agg(F.count_distinct(file_col).alias("every"))
    counts = (lines.select(F.col(file_col).alias("file"), F.explode(space_tokens(F.col(line_col))).alias("word"))
              .groupBy("file", "word").agg(F.count("*").alias("count")))
    spread = counts.groupBy("word").agg(F.count("*").alias("files"))
    weight = F.col("count") * F.log(every.scalar() / F.col("files"))
    return counts.join(spread, "word").select("file", "word", "count", "files", weight.alias("weight"))
