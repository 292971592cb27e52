"""Text-to-type parsing that never fails a job: bad text gives null.

Spark's ``to_date``/``to_timestamp`` raise on bad input under ANSI mode, and the cast-style
parser is lenient (it accepts a bare date as a timestamp, single-digit months, or
surrounding spaces). The helpers here accept exactly the documented forms and return null
for anything else.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# yyyy-MM-dd with a four-digit year and two-digit month and day, nothing around it.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# ISO-8601 date-time: 'T' or a space between date and time, optional fraction, and an
# optional offset ('Z' or +hh:mm / -hh:mm).
ISO_DATETIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}"
    r"(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date_strict(c: str | Column) -> Column:
    """``yyyy-MM-dd`` text to DATE; other text and impossible dates give null."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def parse_iso_timestamp(c: str | Column) -> Column:
    """ISO-8601 date-time text to TIMESTAMP; offsets convert to UTC, none means UTC.

    Anything else, including a bare date, epoch numbers or impossible dates, gives null.
    Assumes a UTC session time zone, which :func:`brooklet.session.configure` sets.
    """
    c = _col(c)
    return F.when(c.rlike(ISO_DATETIME_PATTERN), F.try_to_timestamp(c))


def parse_timestamp_pattern(c: str | Column, pattern: str) -> Column:
    """Text to TIMESTAMP with a pattern of digits such as ``yyyy-MM-dd HH:mm:ss``.

    Each letter of the pattern stands for one digit; any other text gives null.
    """
    digits = "".join("[0-9]" if x.isalpha() else re.escape(x) for x in pattern)
    return F.when(_col(c).rlike(f"^{digits}\\z"), F.try_to_timestamp(_col(c), F.lit(pattern)))


def is_json_object(c: str | Column) -> Column:
    """Whether text holds exactly one JSON value, and that begins as an object."""
    c = _col(c)
    one_value = F.json_array_length(F.concat(F.lit("["), c, F.lit("]"))) == 1
    return one_value & c.rlike(r"^\s*\{")


def parse_json_object(c: str | Column, schema: str | StructType) -> Column:
    """Text holding exactly one JSON object to a struct; null for anything else.

    Text after the object, a second object, an array, single quotes and blank text all give
    null. A missing field, or one whose value does not fit its type, is null on its own.
    """
    c = _col(c)
    return F.from_json(F.when(is_json_object(c), c), schema, {"allowSingleQuotes": "false"})
