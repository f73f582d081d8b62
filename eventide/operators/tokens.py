"""Tokens and word counts over text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import udtf

from eventide.functions.text import space_tokens, trimmed_space_tokens
from eventide.operators.running import DEFAULT_WIDTH, running_count


def tokenize(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """One row per space-separated token, with its 0-based position ``pos``."""
    return lines.select(*keep, F.posexplode(space_tokens(F.col(line_col))).alias("pos", "word"))


def word_counts(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row per distinct token with its number of occurrences."""
    words = lines.select(F.explode(space_tokens(F.col(line_col))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def running_word_counts(lines: DataFrame, line_col: str = "line",
                        width: int = DEFAULT_WIDTH) -> DataFrame:
    """For every token in (seq, pos) order, the count of its word so far."""
    toks = tokenize(lines, line_col)
    return running_count(toks, ["word"], ["seq", "pos"], "count", width)


def trimmed_word_counts(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Word count after trimming U+0000 to U+0020 from each line (native form)."""
    words = lines.select(F.explode(trimmed_space_tokens(F.col(line_col))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


@udtf(returnType="word string, one int")
class SplitWords:
    """Table function: trims a line (U+0000 to U+0020 at both ends), splits it
    at single spaces and emits ``(word, 1)``; a blank line gives one empty word."""

    def eval(self, line: str):
        if line is None:
            return
        for part in _java_trim(line).split(" "):
            yield part, 1


def _java_trim(text: str) -> str:
    start, end = 0, len(text)
    while start < end and text[start] <= " ":
        start += 1
    while end > start and text[end - 1] <= " ":
        end -= 1
    return text[start:end]


def udtf_word_counts(spark, lines: DataFrame, line_col: str = "line", view: str = "udtf_lines") -> DataFrame:
    """Word count through the :class:`SplitWords` table function in SQL (LATERAL join)."""
    spark.udtf.register("split_words", SplitWords)
    lines.select(F.col(line_col).alias("line")).createOrReplaceTempView(view)
    return spark.sql(
        f"SELECT t.word AS word, CAST(SUM(t.one) AS BIGINT) AS count "
        f"FROM {view}, LATERAL split_words(line) t GROUP BY t.word")


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words, ties by word; a distributed top-k."""
    order = [F.col("count").desc(), F.col("word").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "word", "count")


__all__ = ["tokenize", "word_counts", "running_word_counts", "trimmed_word_counts", "SplitWords",
           "udtf_word_counts", "top_words"]
