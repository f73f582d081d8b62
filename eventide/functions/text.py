"""Text expressions: control-character trimming, space tokens, UTF-8 decoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020, the set a JVM String.trim() removes.
_EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+\z"


def strip_control(col: Column) -> Column:
    """Remove every character from U+0000 to U+0020 at both ends.

    Spark's ``trim`` removes only U+0020, so tabs, carriage returns and other
    control characters need this regular expression.
    """
    return F.regexp_replace(col, _EDGE_CONTROL, "")


def space_tokens(line: Column) -> Column:
    """Split a line at every single U+0020 space.

    An empty line gives one empty token, a line of spaces only gives none, and
    otherwise trailing spaces are dropped before splitting, so leading and
    doubled spaces give empty tokens. Tabs and other white space stay inside
    tokens.
    """
    stripped = F.rtrim(line)
    return (F.when(line == F.lit(""), F.array(F.lit("")))
            .when(stripped == F.lit(""), F.array().cast("array<string>"))
            .otherwise(F.split(stripped, " ", -1)))


def trimmed_space_tokens(line: Column) -> Column:
    """Tokens of a line after removing U+0000 to U+0020 at both ends.

    A blank line therefore gives one empty token and leading empty tokens
    vanish.
    """
    return space_tokens(strip_control(line))


def utf8_text(raw: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence by U+FFFD."""
    return F.make_valid_utf8(raw.cast("string"))
