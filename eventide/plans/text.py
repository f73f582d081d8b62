"""Jobs over text lines: tokens and word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators import tokens
from eventide.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every space-separated token of every line, with its position."""
    return tokens.tokenize(_lines(spark, data_dir))


def batch_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """One final count per word over all lines."""
    return tokens.word_counts(_lines(spark, data_dir))


def running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every token in arrival order, the count of its word so far."""
    return tokens.running_word_counts(_lines(spark, data_dir)).select("seq", "pos", "word", "count")


def udtf_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word count through the SQL table function that trims and splits lines."""
    return tokens.udtf_word_counts(spark, _lines(spark, data_dir))


def top_words(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words, ranked (ties by word)."""
    return tokens.top_words(tokens.word_counts(_lines(spark, data_dir)), k)


# ---------------------------------------------------------------------------
# SQL (DuckDB, tables as views under their names) stating what the jobs return.
# ---------------------------------------------------------------------------

TOKENS_CTE = r"""t AS (SELECT seq, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                         ELSE string_split(rtrim(line, ' '), ' ') END AS toks FROM text_lines),
tok AS (SELECT seq, CAST(unnest(range(len(toks))) AS INTEGER) AS pos, unnest(toks) AS word FROM t)"""

# Space tokens of every line with their positions.
LINE_TOKENS_SQL = f"WITH {TOKENS_CTE} SELECT seq, pos, word FROM tok"

# Occurrences of every token.
WORD_COUNTS_SQL = f"WITH {TOKENS_CTE} SELECT word, count(*) AS count FROM tok GROUP BY word"

# Count of each token's word so far, in (seq, pos) order.
RUNNING_WORD_COUNTS_SQL = f"""WITH {TOKENS_CTE}
SELECT seq, pos, word, count(*) OVER (PARTITION BY word ORDER BY seq, pos
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS count FROM tok"""

# Word counts after trimming U+0000 to U+0020 from each line.
TRIMMED_WORD_COUNTS_SQL = r"""
WITH t AS (SELECT regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s FROM text_lines),
w AS (SELECT unnest(CASE WHEN s = '' THEN [''] ELSE string_split(s, ' ') END) AS word FROM t)
SELECT word, count(*) AS count FROM w GROUP BY word
"""

# The 100 most frequent tokens.
TOP_100_WORDS_SQL = f"""WITH {TOKENS_CTE},
c AS (SELECT word, count(*) AS count FROM tok GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY count DESC, word ASC) AS INTEGER) AS rank, word, count
FROM c ORDER BY count DESC, word ASC LIMIT 100"""
