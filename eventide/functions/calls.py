"""Call-record expressions: the typed schema, success test and line parser."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventide.functions.text import strip_control

# The six fields of a call record, in line order.
CALL_COLUMNS = ["sid", "call_out", "call_in", "call_type", "call_time", "duration"]

# A signed decimal integer: optional sign, ASCII digits only.
_SIGNED_DIGITS = r"^[+-]?[0-9]+\z"


def is_success(call_type: Column) -> Column:
    """Exact, case-sensitive test for a successful call (null is not success)."""
    return F.coalesce(call_type == F.lit("success"), F.lit(False))


def _strict_long(text: Column) -> Column:
    """The text as a bigint if it is a signed decimal within 64 bits, else null."""
    return F.when(text.rlike(_SIGNED_DIGITS), text.try_cast("bigint"))


def parse_call_line(line: Column) -> Column:
    """Parse ``sid,call_out,call_in,call_type,call_time,duration``.

    The line is split at every comma with no quoting; it needs at least six
    fields and later ones are ignored. The first six lose U+0000 to U+0020 at
    both ends, and the last two must be signed 64-bit decimal integers.
    Returns a struct with ``valid`` and the six typed fields, all null when
    the line is not valid.
    """
    fields = F.split(line, ",", -1)
    parts = [strip_control(F.get(fields, i)) for i in range(6)]
    call_time = _strict_long(parts[4])
    duration = _strict_long(parts[5])
    valid = (F.size(fields) >= 6) & call_time.isNotNull() & duration.isNotNull()
    valid = F.coalesce(valid, F.lit(False))
    typed = parts[:4] + [call_time, duration]
    return F.struct(valid.alias("valid"),
                    *[F.when(valid, value).alias(name) for name, value in zip(CALL_COLUMNS, typed)])
