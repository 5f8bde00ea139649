"""Cleaning of landed user, post and comment records.

Each landed record table may hold several copies of an id: exact repeats of
one landed record (equal ``seq``) and later, changed copies.  The first copy to
arrive (lowest ``seq``) wins, *before* any validation, so an id whose first
copy is invalid disappears even when a later copy would pass.

Scale notes
-----------
* Rows with a NULL id are removed before the deduplicating shuffle.  They
  would be removed afterwards anyway, and left in they would all hash to one
  shuffle partition (about 1% of every table).
* Deduplication is a window ``row_number`` over ``id`` ordered by ``seq``;
  Spark plans it with ``WindowGroupLimit`` so copies are trimmed on the map
  side before the exchange.  Ids are nearly unique, so no key is hot.
* Validation filters on other columns stay above the window (Catalyst never
  pushes them through it), which keeps the first-copy rule intact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from townsquare.functions.timestamps import parse_timestamp, parse_timestamp_sql

USER_DATE_COLUMNS = ("dateOfBirth", "registerDate", "updatedDate")
LOCATION_FIELDS = ("street", "city", "state", "country", "timezone")

USER_COLUMNS = (
    "id", "title", "firstName", "lastName", "email", "picture",
    "dateOfBirth", "registerDate", "updatedDate",
    "loc_street", "loc_city", "loc_state", "loc_country", "loc_timezone", "phone",
)
POST_COLUMNS = ("id", "ownerId", "likes", "tags", "text", "image", "link", "publishDate")
COMMENT_COLUMNS = ("id", "message", "post", "ownerId", "publishDate")


def require(df: DataFrame, column: str) -> DataFrame:
    """Drop rows whose ``column`` is NULL (an empty string stays)."""
    return df.filter(F.col(column).isNotNull())


def dedup_first(df: DataFrame, keys: Sequence[str] = ("id",), order: str = "seq") -> DataFrame:
    """Keep, per key, the row that arrived first (lowest ``order``).

    Rows with equal ``order`` are copies of one landed record, so any of them
    may be kept.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order).asc())
    return (
        df.withColumn("_arrival_rank", F.row_number().over(w))
        .filter(F.col("_arrival_rank") == 1)
        .drop("_arrival_rank")
    )


def first_copy_per_id(df: DataFrame) -> DataFrame:
    """Steps shared by every entity: non-NULL id, then first copy per id."""
    return dedup_first(require(df, "id"), ("id",), "seq")


def extract_field(df: DataFrame, struct: str, field: str, name: str) -> DataFrame:
    """Replace a struct column by one of its fields."""
    return df.withColumn(name, F.col(struct).getField(field)).drop(struct)


def flatten(df: DataFrame, struct: str, fields: Sequence[str], prefix: str) -> DataFrame:
    """Expand struct fields into ``prefix + field`` columns; NULL struct gives NULLs."""
    present = set()
    dtype = df.schema[struct].dataType
    if hasattr(dtype, "fieldNames"):
        present = set(dtype.fieldNames())
    cols = {
        f"{prefix}{f}": (F.col(struct).getField(f) if f in present else F.lit(None).cast("string"))
        for f in fields
    }
    return df.withColumns(cols).drop(struct)


def drop_negative(df: DataFrame, column: str) -> DataFrame:
    """Drop rows whose ``column`` is below zero; NULL and zero stay."""
    return df.filter(F.col(column).isNull() | (F.col(column) >= 0))


def clean_users(records: DataFrame) -> DataFrame:
    """Stored user rows from landed user records."""
    df = first_copy_per_id(records)
    df = df.withColumns({c: parse_timestamp(F.col(c)) for c in USER_DATE_COLUMNS})
    df = flatten(df, "location", LOCATION_FIELDS, "loc_")
    return df.select(*USER_COLUMNS)


def kept_posts(records: DataFrame) -> DataFrame:
    """The landed post rows that cleaning keeps, still with the raw ``owner``.

    After the first copy per id is chosen: rows without an owner object are
    dropped (an owner with a NULL id stays, giving a NULL ``ownerId``), then rows
    with negative likes.
    """
    df = first_copy_per_id(records)
    df = require(df, "owner")
    return drop_negative(df, "likes")


def kept_comments(records: DataFrame) -> DataFrame:
    """The landed comment rows that cleaning keeps, still with the raw ``owner``."""
    return require(first_copy_per_id(records), "owner")


def clean_posts(records: DataFrame) -> DataFrame:
    """Stored post rows from landed post records."""
    df = extract_field(kept_posts(records), "owner", "id", "ownerId")
    df = df.withColumn("publishDate", parse_timestamp(F.col("publishDate")))
    return df.select(*POST_COLUMNS)


def clean_comments(records: DataFrame) -> DataFrame:
    """Stored comment rows from landed comment records."""
    df = extract_field(kept_comments(records), "owner", "id", "ownerId")
    df = df.withColumn("publishDate", parse_timestamp(F.col("publishDate")))
    return df.select(*COMMENT_COLUMNS)


# Reference SQL (DuckDB, over the landed tables as views of the same names)
# stating what each cleaning job returns; the tests compare the jobs with it.
_P = parse_timestamp_sql

CLEAN_USERS_SQL = f"""
SELECT id, title, firstName, lastName, email, picture,
       {_P('dateOfBirth')} AS dateOfBirth, {_P('registerDate')} AS registerDate,
       {_P('updatedDate')} AS updatedDate,
       location.street AS loc_street, location.city AS loc_city, location.state AS loc_state,
       location.country AS loc_country, location.timezone AS loc_timezone, phone
FROM (SELECT * FROM user_records QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1)
WHERE id IS NOT NULL
"""

CLEAN_POSTS_SQL = f"""
SELECT id, owner.id AS ownerId, likes, tags, text, image, link, {_P('publishDate')} AS publishDate
FROM (SELECT * FROM post_records QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1)
WHERE id IS NOT NULL AND owner IS NOT NULL AND (likes IS NULL OR likes >= 0)
"""

CLEAN_COMMENTS_SQL = f"""
SELECT id, message, post, owner.id AS ownerId, {_P('publishDate')} AS publishDate
FROM (SELECT * FROM comment_records QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1)
WHERE id IS NOT NULL AND owner IS NOT NULL
"""

CLEAN_TABLES_SQL = f"""clean_users AS ({CLEAN_USERS_SQL}),
clean_posts AS ({CLEAN_POSTS_SQL}),
clean_comments AS ({CLEAN_COMMENTS_SQL})"""
