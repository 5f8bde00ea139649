"""Parsing of the date text that the social API sends.

Three shapes are accepted, all read as instants and stored as zoneless UTC
wall-clock values (``TIMESTAMP_NTZ``) rounded to the nearest whole second:

* ``2024-01-02T03:04:05.678Z``   UTC with milliseconds
* ``2024-01-02 03:04:05``        taken as UTC
* ``2024-01-02T05:04:05+02:00``  with an offset, converted to UTC

Anything else (NULL, empty, ``N/A``, ``2024``, ``12:30``, day-first text) and
impossible calendar values (``0000-00-00 00:00:00``, ``2024-02-30 ...``) give
NULL.  The conversion is pure arithmetic on ``TIMESTAMP_NTZ`` values, so the
result does not depend on the session time zone, and it stays a JVM-side
expression inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted date-text shapes: UTC with milliseconds, plain, and with an offset.
UTC_MILLIS_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:[0-5]\d:[0-5]\d\.\d{3}Z\z"
PLAIN_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:[0-5]\d:[0-5]\d\z"
OFFSET_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:[0-5]\d:[0-5]\d[+-](0\d|1[0-8]):[0-5]\d\z"


def _part(text: Column, pos: int, length: int) -> Column:
    return F.substring(text, pos, length).cast("int")


def timestamp_shape(text: Column) -> Column:
    """0 when ``text`` has none of the accepted shapes, else 1, 2 or 3."""
    return (
        F.when(text.rlike(UTC_MILLIS_SHAPE), F.lit(1))
        .when(text.rlike(PLAIN_SHAPE), F.lit(2))
        .when(text.rlike(OFFSET_SHAPE), F.lit(3))
        .otherwise(F.lit(0))
    )


def parse_timestamp(col: Column | str) -> Column:
    """Parse date text into a UTC ``TIMESTAMP_NTZ`` rounded to the second.

    Returns NULL for text of any other shape and for impossible dates.
    """
    text = F.col(col) if isinstance(col, str) else col
    shape = timestamp_shape(text)
    wall = F.try_make_timestamp_ntz(
        _part(text, 1, 4),
        _part(text, 6, 2),
        _part(text, 9, 2),
        _part(text, 12, 2),
        _part(text, 15, 2),
        _part(text, 18, 2),
    )
    # Half a second or more of milliseconds rounds up to the next second.
    round_up = F.when((shape == 1) & (_part(text, 21, 3) >= 500), F.lit(1)).otherwise(F.lit(0))
    sign = F.when(F.substring(text, 20, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_seconds = F.when(
        shape == 3, sign * (_part(text, 21, 2) * 3600 + _part(text, 24, 2) * 60)
    ).otherwise(F.lit(0))
    shift = F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), (round_up - offset_seconds).cast("decimal(18,6)")
    )
    return F.when(shape > 0, wall + shift).cast("timestamp_ntz")


def is_unparsable(col: Column | str) -> Column:
    """True for non-NULL text that :func:`parse_timestamp` turns into NULL."""
    text = F.col(col) if isinstance(col, str) else col
    return text.isNotNull() & parse_timestamp(text).isNull()


def whole_minutes_between(start: Column, end: Column) -> Column:
    """Whole minutes of ``end - start`` truncated toward zero, as BIGINT.

    Computed from the day-time interval of two ``TIMESTAMP_NTZ`` values, so no
    time-zone or daylight-saving rule can shift it.
    """
    gap = end - start
    return (
        F.extract(F.lit("DAY"), gap).cast("bigint") * 1440
        + F.extract(F.lit("HOUR"), gap).cast("bigint") * 60
        + F.extract(F.lit("MINUTE"), gap).cast("bigint")
    )


def parse_timestamp_sql(column: str) -> str:
    """The date-text rule above as a DuckDB SQL expression over ``column``.

    Used by the reference SQL that tests compare the Spark jobs with.
    """
    t = column
    return f"""(CASE
        WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:[0-5]\\d:[0-5]\\d\\.\\d{{3}}Z')
          THEN try_strptime(substr({t}, 1, 19), '%Y-%m-%dT%H:%M:%S')
               + CASE WHEN CAST(substr({t}, 21, 3) AS INTEGER) >= 500 THEN INTERVAL 1 SECOND
                      ELSE INTERVAL 0 SECOND END
        WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:[0-5]\\d:[0-5]\\d')
          THEN try_strptime({t}, '%Y-%m-%d %H:%M:%S')
        WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:[0-5]\\d:[0-5]\\d[+-](0\\d|1[0-8]):[0-5]\\d')
          THEN try_strptime(substr({t}, 1, 19), '%Y-%m-%dT%H:%M:%S')
               - (CASE WHEN substr({t}, 20, 1) = '-' THEN -1 ELSE 1 END)
                 * (CAST(substr({t}, 21, 2) AS INTEGER) * 3600 + CAST(substr({t}, 24, 2) AS INTEGER) * 60)
                 * INTERVAL 1 SECOND
      END)"""


def whole_minutes_sql(start: str, end: str) -> str:
    """DuckDB SQL for :func:`whole_minutes_between`: ``end - start`` in whole minutes toward zero."""
    return f"CAST(trunc((epoch({end}) - epoch({start})) / 60.0) AS BIGINT)"
