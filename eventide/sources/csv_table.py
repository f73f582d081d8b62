"""Headerless CSV files registered as named tables with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Declared schema of a six-column call CSV under generic field names.
CALL_CSV_SCHEMA = "f1 string, f2 string, f3 string, f4 string, f5 bigint, f6 bigint"

# Rows per written file.
ROWS_PER_FILE = 2_000_000

# What the reader gives for a quoted empty field, to tell it from a null.
_QUOTED_EMPTY = "\x00empty\x00"


def write_csv(rows: DataFrame, path: str) -> None:
    """Write ``rows`` as headerless CSV files that keep every text as it is."""
    (rows.write.option("header", "false").option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false").option("encoding", "UTF-8").option("lineSep", "\n")
     .option("maxRecordsPerFile", ROWS_PER_FILE).csv(path))


def register_csv_table(spark: SparkSession, path: str, name: str,
                       schema: str = CALL_CSV_SCHEMA) -> DataFrame:
    """Register ``path`` as temp view ``name`` and return a scan of it.

    The schema is declared, never inferred, and a line that does not fit it
    fails the job (``FAILFAST``) instead of being skipped or nulled. Text is
    read as written: no trimming of values, UTF-8, a field without characters
    is null and a quoted empty one is the empty text. A quoted text may hold line
    breaks, so a file is read by one task: keep files to a moderate size, as
    :func:`write_csv` does.
    """
    df = (spark.read.schema(schema)
          .option("header", "false").option("mode", "FAILFAST").option("encoding", "UTF-8")
          .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
          .option("nullValue", "").option("emptyValue", _QUOTED_EMPTY)
          .option("multiLine", "true").option("lineSep", "\n")
          .csv(path))
    fields = [F.when(F.col(f.name) == _QUOTED_EMPTY, "").otherwise(F.col(f.name)).alias(f.name)
              if isinstance(f.dataType, StringType) else F.col(f.name) for f in df.schema]
    df.select(*fields).createOrReplaceTempView(name)
    return spark.table(name)
