"""Version history of records that are fetched again and again."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ARRIVAL = ("fetched_at", "seq")


def record_versions(records: DataFrame, key: str = "id", arrival: Sequence[str] = ARRIVAL) -> DataFrame:
    """Every version of each ``key``'s record, with the time from which and to which it was valid.

    Records are ordered by ``arrival``, whose first column is their time.
    Successive ones that are equal in all other columns are one version; a
    return to earlier values is a new one.  ``changed`` names the columns that
    differ from the version before.  Rows with a NULL ``key`` are left out.

    All three windows share one shuffle by ``key``.
    """
    content = [c for c in records.columns if c != key and c not in arrival]
    in_order = Window.partitionBy(key).orderBy(*arrival)
    before = F.lag(F.struct(*content)).over(in_order)
    compared = records.filter(F.col(key).isNotNull()).withColumn("_before", before).withColumn("_first", F.row_number().over(in_order) == 1)
    differing = [F.when(~F.col(c).eqNullSafe(F.col("_before")[c]), F.lit(c)) for c in sorted(content)]
    changed = F.when(F.col("_first"), F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differing)))
    starts = compared.withColumn("changed", changed).filter(F.col("_first") | (F.size("changed") > 0))
    since = F.col(arrival[0]).cast("timestamp_ntz")
    return starts.select(
        key, F.row_number().over(in_order).alias("version"), since.alias("valid_from"), F.lead(since).over(in_order).alias("valid_to"),
        "changed", *content)


# Reference SQL (DuckDB, over the landed tables as views of the same names).
USER_HISTORY_SQL = """
WITH ordered AS (
  SELECT *, lag(c) OVER w AS before, row_number() OVER w AS n
  FROM (SELECT *, {'title': title, 'firstName': firstName, 'lastName': lastName, 'email': email, 'picture': picture, 'dateOfBirth': dateOfBirth,
                   'registerDate': registerDate, 'updatedDate': updatedDate, 'location': location, 'phone': phone} AS c
        FROM user_records WHERE id IS NOT NULL)
  WINDOW w AS (PARTITION BY id ORDER BY fetched_at, seq))
SELECT id, row_number() OVER v AS version, fetched_at AS valid_from, lead(fetched_at) OVER v AS valid_to,
       CASE WHEN n = 1 THEN [] ELSE list_filter([
         CASE WHEN dateOfBirth IS DISTINCT FROM before.dateOfBirth THEN 'dateOfBirth' END,
         CASE WHEN email IS DISTINCT FROM before.email THEN 'email' END,
         CASE WHEN firstName IS DISTINCT FROM before.firstName THEN 'firstName' END,
         CASE WHEN lastName IS DISTINCT FROM before.lastName THEN 'lastName' END,
         CASE WHEN location IS DISTINCT FROM before.location THEN 'location' END,
         CASE WHEN phone IS DISTINCT FROM before.phone THEN 'phone' END,
         CASE WHEN picture IS DISTINCT FROM before.picture THEN 'picture' END,
         CASE WHEN registerDate IS DISTINCT FROM before.registerDate THEN 'registerDate' END,
         CASE WHEN title IS DISTINCT FROM before.title THEN 'title' END,
         CASE WHEN updatedDate IS DISTINCT FROM before.updatedDate THEN 'updatedDate' END], lambda x: x IS NOT NULL) END AS changed,
       title, firstName, lastName, email, picture, dateOfBirth, registerDate, updatedDate, location, phone
FROM ordered WHERE n = 1 OR c IS DISTINCT FROM before
WINDOW v AS (PARTITION BY id ORDER BY fetched_at, seq)
"""
