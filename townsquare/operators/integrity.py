"""Data checks on landed and clean tables.

Parquet catalog tables cannot enforce keys, so each constraint of the stored
tables becomes a job that returns the violating rows; the batch job fails
when a fatal check returns any.  Every check is a grouped aggregation or an
anti join, so it shuffles on the key it checks and nothing else.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from townsquare.functions.timestamps import (
    is_unparsable,
    parse_timestamp,
    parse_timestamp_sql,
    whole_minutes_between,
    whole_minutes_sql,
)
from townsquare.operators.cleaning import CLEAN_TABLES_SQL

# Declared stored column limits: text columns and their maximum length in characters.
USER_TEXT_LIMITS = {"id": 255, "title": 255, "firstName": 255, "lastName": 255, "email": 500, "picture": 500}
POST_TEXT_LIMITS = {"id": 255, "ownerId": 255}
COMMENT_TEXT_LIMITS = {"id": 255, "post": 255, "ownerId": 255}
INT32_MIN, INT32_MAX = -2147483648, 2147483647

# Date-text columns of each landed record table.
RECORD_DATE_COLUMNS = {
    "user_records": ("dateOfBirth", "registerDate", "updatedDate"),
    "post_records": ("publishDate",),
    "comment_records": ("publishDate",),
}


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def primary_key_violations(df: DataFrame, key: str = "id") -> DataFrame:
    """``(id, n, reason)`` for NULL keys and keys on more than one row.

    Counting per key is a partial aggregation, so even a key repeated on a
    third of the rows reaches the exchange as one row per task.
    """
    return (
        df.groupBy(F.col(key).alias("id"))
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("id").isNull() | (F.col("n") > 1))
        .select("id", "n", F.when(F.col("id").isNull(), "null").otherwise("duplicate").alias("reason"))
    )


def primary_key_check(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Key violations of several tables, labelled by table name."""
    return union_all(
        [primary_key_violations(df).select(F.lit(name).alias("table_name"), "id", "n", "reason")
         for name, df in tables.items()]
    )


def foreign_key_violations(child: DataFrame, column: str, parent: DataFrame, key: str = "id") -> DataFrame:
    """Child rows whose non-NULL ``column`` matches no parent ``key``."""
    parents = parent.select(F.col(key).alias("_parent_key"))
    return child.filter(F.col(column).isNotNull()).join(
        parents, F.col(column) == F.col("_parent_key"), "left_anti"
    )


def owner_foreign_key_check(users: DataFrame, posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Posts and comments whose owner id names no user."""
    return union_all([
        foreign_key_violations(df, "ownerId", users).select(
            F.lit(name).alias("table_name"), "id", F.col("ownerId").alias("owner_id"))
        for name, df in (("posts", posts), ("comments", comments))
    ])


def orphan_comment_posts(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Comments that point at a post that is not among the posts."""
    return foreign_key_violations(comments, "post", posts).select("id", "post")


def _violations(df: DataFrame, table: str, checks: list[Column]) -> DataFrame:
    found = F.filter(F.array(*checks), lambda c: c.isNotNull())
    return (
        df.select("id", F.explode(found).alias("v"))
        .select(F.lit(table).alias("table_name"), "id", "v.column_name", "v.problem", "v.value_length")
    )


def _too_long(column: str, limit: int) -> Column:
    n = F.length(F.col(column))
    return F.when(n > limit, F.struct(
        F.lit(column).alias("column_name"), F.lit("too_long").alias("problem"),
        n.cast("int").alias("value_length")))


def _out_of_int32(column: str) -> Column:
    v = F.col(column)
    return F.when((v < INT32_MIN) | (v > INT32_MAX), F.struct(
        F.lit(column).alias("column_name"), F.lit("out_of_range").alias("problem"),
        F.lit(None).cast("int").alias("value_length")))


def limit_checks(table: str) -> list[Column]:
    """For each declared limit of clean rows of ``table``: what breaks it, or NULL."""
    texts = {"users": USER_TEXT_LIMITS, "posts": POST_TEXT_LIMITS, "comments": COMMENT_TEXT_LIMITS}[table]
    return [_too_long(c, n) for c, n in texts.items()] + ([_out_of_int32("likes")] if table == "posts" else [])


def is_unfit(table: str) -> Column:
    """Whether a clean row of ``table`` breaks a declared limit; never NULL."""
    return reduce(or_, [check.isNotNull() for check in limit_checks(table)])


def conform_violations(users: DataFrame, posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Clean rows whose values do not fit the declared stored column types.

    Length counts characters (code points).  Each table is scanned once; the
    checks of one row travel as an array that is exploded only for rows that
    break something.
    """
    return union_all([_violations(df, table, limit_checks(table)) for table, df in (("users", users), ("posts", posts), ("comments", comments))])


def timestamp_parse_rejects(records: Mapping[str, DataFrame]) -> DataFrame:
    """Date text that cannot be parsed, one row per (table, seq, column).

    Exact repeats of a landed record share ``seq`` and collapse into one row.
    """
    frames = []
    for table, columns in RECORD_DATE_COLUMNS.items():
        df = records[table]
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
        frames.append(
            df.select("seq", F.explode(cells).alias("cell"))
            .select(F.lit(table).alias("table_name"), "seq", "cell.column_name", "cell.value")
            .filter(is_unparsable(F.col("value")))
        )
    return union_all(frames).dropDuplicates(["table_name", "seq", "column_name", "value"])


def column_null_profile(records: Mapping[str, DataFrame]) -> DataFrame:
    """NULL count of every top-level column, one scan per table."""
    frames = []
    for table, df in records.items():
        counts = df.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count(F.when(F.col(f"`{c}`").isNull(), 1)).alias(f"n{i}") for i, c in enumerate(df.columns)],
        )
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("nulls"))
                          for i, c in enumerate(df.columns)])
        frames.append(counts.select(
            F.lit(table).alias("table_name"), F.col("_rows").alias("rows"), F.explode(pairs).alias("p")
        ).select("table_name", "p.column_name", "rows", F.col("p.nulls").cast("bigint").alias("nulls")))
    return union_all(frames)


def copy_conflicts(records: Mapping[str, DataFrame]) -> DataFrame:
    """Ids delivered more than once with differing content.

    A version is the record without ``seq`` and ``fetched_at``.  Rows are first
    collapsed per (id, version) so a much-repeated id reaches the second
    grouping as one row per version.
    """
    frames = []
    for table, df in records.items():
        content = [c for c in df.columns if c not in ("seq", "fetched_at", "id")]
        per_version = (
            df.filter(F.col("id").isNotNull())
            .groupBy("id", F.struct(*content).alias("_version"))
            .agg(F.count(F.lit(1)).alias("copies"), F.min("seq").alias("first_seq"))
        )
        frames.append(
            per_version.groupBy("id")
            .agg(F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("versions"),
                 F.min("first_seq").alias("first_seq"))
            .filter(F.col("versions") >= 2)
            .select(F.lit(table).alias("table_name"), "id", F.col("copies").cast("bigint").alias("copies"),
                    F.col("versions").cast("bigint").alias("versions"), "first_seq")
        )
    return union_all(frames)


def owner_snapshot_mismatch(users: DataFrame, kept_posts: DataFrame, kept_comments: DataFrame) -> DataFrame:
    """Kept posts and comments whose embedded owner names differ from the user's."""
    names = users.select(F.col("id").alias("owner_id"), F.col("firstName").alias("user_first"),
                         F.col("lastName").alias("user_last"))
    frames = []
    for table, df in (("posts", kept_posts), ("comments", kept_comments)):
        embedded = df.select(
            "id", F.col("owner.id").alias("owner_id"),
            F.col("owner.firstName").alias("embedded_first"), F.col("owner.lastName").alias("embedded_last"),
        ).filter(F.col("owner_id").isNotNull())
        frames.append(
            embedded.join(names, "owner_id", "inner")
            .filter(~F.col("embedded_first").eqNullSafe(F.col("user_first"))
                    | ~F.col("embedded_last").eqNullSafe(F.col("user_last")))
            .select(F.lit(table).alias("table_name"), "id", "owner_id", "embedded_first", "embedded_last",
                    "user_first", "user_last")
        )
    return union_all(frames)


def early_comments(users: DataFrame, posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Comments dated before their post, or before their author registered.

    Both joins are many-to-one towards unique ids; a post holding a large
    share of the comments is a skewed join key that adaptive execution splits.
    """
    dated = comments.filter(F.col("publishDate").isNotNull()).select(
        "id", "post", "ownerId", F.col("publishDate").alias("at"))
    post_times = posts.filter(F.col("publishDate").isNotNull()).select(
        F.col("id").alias("post"), F.col("publishDate").alias("later"))
    reg_times = users.filter(F.col("registerDate").isNotNull()).select(
        F.col("id").alias("ownerId"), F.col("registerDate").alias("later"))
    frames = []
    for reason, key, times in (("before_post", "post", post_times), ("before_registration", "ownerId", reg_times)):
        frames.append(
            dated.filter(F.col(key).isNotNull()).join(times, key, "inner")
            .filter(F.col("at") < F.col("later"))
            .select("id", F.lit(reason).alias("reason"),
                    whole_minutes_between(F.col("at"), F.col("later")).alias("minutes_early"))
        )
    return union_all(frames)


#: Late arrivals are found in blocks of 2 to the power BLOCK_BITS ranges, level by level, for ``seq`` of up to SEQ_BITS bits.
BLOCK_BITS, SEQ_BITS = 16, 64


def late_arrivals(records: DataFrame, allowance_minutes: int = 60) -> DataFrame:
    """Records whose event time lies more than the allowance behind earlier arrivals.

    ``high_mark`` is the running maximum of event time over lower ``seq``.  It
    is computed without a global sort window.  Records are in blocks by ranges
    of ``seq``, and blocks in larger blocks, up to one that holds all.  At every
    level a window within the next larger block carries the maximum of the
    smaller ones before, so no task goes through more than one block.
    """
    events = (
        records.select("seq", "id", parse_timestamp(F.col("publishDate")).alias("publish_date"))
        .filter(F.col("publish_date").isNotNull())
        .dropDuplicates(["seq", "id", "publish_date"])
    )
    before = Window.partitionBy("outer").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    levels = SEQ_BITS // BLOCK_BITS
    peaks = [events.groupBy(F.shiftright("seq", BLOCK_BITS).alias("block")).agg(F.max("publish_date").alias("peak"))]
    for _ in range(levels - 1):
        peaks.append(peaks[-1].groupBy(F.shiftright("block", BLOCK_BITS).alias("block")).agg(F.max("peak").alias("peak")))
    entering = None
    for level in reversed(peaks):
        own = level.withColumn("outer", F.shiftright("block", BLOCK_BITS)).withColumn("own", F.max("peak").over(before))
        if entering is not None:
            own = own.join(entering.select(F.col("block").alias("outer"), "mark"), "outer").withColumn("own", F.greatest("own", "mark"))
        entering = own.select("block", F.col("own").alias("mark"))
    within = Window.partitionBy("block").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    marked = events.withColumn("block", F.shiftright("seq", BLOCK_BITS)).withColumn("before", F.max("publish_date").over(within)).join(
        entering, "block").withColumn("high_mark", F.greatest("mark", "before"))
    return (
        marked.filter(F.col("high_mark") > F.col("publish_date") + F.expr(f"INTERVAL {allowance_minutes} MINUTES"))
        .select("seq", "id", "publish_date", "high_mark",
                whole_minutes_between(F.col("publish_date"), F.col("high_mark")).alias("lateness_minutes"))
    )


# Reference SQL (DuckDB, over the landed tables as views of the same names)
# stating what the checks above return; the tests compare the jobs with it.

_RECORD_TABLES = ("user_records", "post_records", "comment_records")

PRIMARY_KEY_CHECK_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, id, count(*) AS n,
        CASE WHEN id IS NULL THEN 'null' ELSE 'duplicate' END AS reason
        FROM {t} GROUP BY id HAVING id IS NULL OR count(*) > 1"""
    for t in _RECORD_TABLES
)

OWNER_FOREIGN_KEY_CHECK_SQL = f"""
WITH {CLEAN_TABLES_SQL}
SELECT 'posts' AS table_name, id, ownerId AS owner_id FROM clean_posts
WHERE ownerId IS NOT NULL AND ownerId NOT IN (SELECT id FROM clean_users)
UNION ALL
SELECT 'comments', id, ownerId FROM clean_comments
WHERE ownerId IS NOT NULL AND ownerId NOT IN (SELECT id FROM clean_users)
"""

ORPHAN_COMMENT_POSTS_SQL = f"""
WITH {CLEAN_TABLES_SQL}
SELECT id, post FROM clean_comments
WHERE post IS NOT NULL AND post NOT IN (SELECT id FROM clean_posts)
"""

_LIMIT_CHECKS = (
    [("users", "clean_users", c, n) for c, n in USER_TEXT_LIMITS.items()]
    + [("posts", "clean_posts", c, n) for c, n in POST_TEXT_LIMITS.items()]
    + [("comments", "clean_comments", c, n) for c, n in COMMENT_TEXT_LIMITS.items()]
)

CONFORM_VIOLATIONS_SQL = f"WITH {CLEAN_TABLES_SQL}\n" + " UNION ALL ".join(
    [f"""SELECT '{t}' AS table_name, id, '{c}' AS column_name, 'too_long' AS problem,
         CAST(length({c}) AS INTEGER) AS value_length FROM {src} WHERE length({c}) > {n}"""
     for t, src, c, n in _LIMIT_CHECKS]
    + [f"""SELECT 'posts', id, 'likes', 'out_of_range', CAST(NULL AS INTEGER) FROM clean_posts
         WHERE likes < {INT32_MIN} OR likes > {INT32_MAX}"""]
)

TIMESTAMP_PARSE_REJECTS_SQL = " UNION ".join(
    f"""SELECT '{t}' AS table_name, seq, '{c}' AS column_name, {c} AS value FROM {t}
        WHERE {c} IS NOT NULL AND {parse_timestamp_sql(c)} IS NULL"""
    for t, cols in RECORD_DATE_COLUMNS.items() for c in cols
)

# Top-level columns of the landed record tables.
RECORD_COLUMNS = {
    "user_records": ("seq", "fetched_at", "id", "title", "firstName", "lastName", "email", "picture",
                     "dateOfBirth", "registerDate", "updatedDate", "location", "phone"),
    "post_records": ("seq", "fetched_at", "id", "owner", "likes", "tags", "text", "image", "link",
                     "publishDate"),
    "comment_records": ("seq", "fetched_at", "id", "message", "owner", "post", "publishDate"),
}

COLUMN_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows,
        count(*) FILTER (WHERE "{c}" IS NULL) AS nulls FROM {t}"""
    for t, cols in RECORD_COLUMNS.items() for c in cols
)

COPY_CONFLICTS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, c.id, c.copies, v.versions, c.first_seq
        FROM (SELECT id, count(*) AS copies, min(seq) AS first_seq FROM {t}
              WHERE id IS NOT NULL GROUP BY id) c
        JOIN (SELECT id, count(*) AS versions
              FROM (SELECT DISTINCT * EXCLUDE (seq, fetched_at) FROM {t} WHERE id IS NOT NULL)
              GROUP BY id) v ON c.id = v.id
        WHERE v.versions >= 2"""
    for t in _RECORD_TABLES
)

OWNER_SNAPSHOT_MISMATCH_SQL = f"""
WITH {CLEAN_TABLES_SQL},
kept AS (
  SELECT 'posts' AS table_name, id, owner FROM
    (SELECT * FROM post_records QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1)
  WHERE id IS NOT NULL AND owner IS NOT NULL AND (likes IS NULL OR likes >= 0)
  UNION ALL
  SELECT 'comments', id, owner FROM
    (SELECT * FROM comment_records QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1)
  WHERE id IS NOT NULL AND owner IS NOT NULL)
SELECT k.table_name, k.id, k.owner.id AS owner_id, k.owner.firstName AS embedded_first,
       k.owner.lastName AS embedded_last, u.firstName AS user_first, u.lastName AS user_last
FROM kept k JOIN clean_users u ON k.owner.id = u.id
WHERE k.owner.firstName IS DISTINCT FROM u.firstName OR k.owner.lastName IS DISTINCT FROM u.lastName
"""

EARLY_COMMENTS_SQL = f"""
WITH {CLEAN_TABLES_SQL}
SELECT c.id, 'before_post' AS reason, {whole_minutes_sql('c.publishDate', 'p.publishDate')} AS minutes_early
FROM clean_comments c JOIN clean_posts p ON c.post = p.id
WHERE c.publishDate < p.publishDate
UNION ALL
SELECT c.id, 'before_registration', {whole_minutes_sql('c.publishDate', 'u.registerDate')}
FROM clean_comments c JOIN clean_users u ON c.ownerId = u.id
WHERE c.publishDate < u.registerDate
"""

LATE_ARRIVALS_SQL = f"""
WITH events AS (SELECT DISTINCT seq, id, {parse_timestamp_sql('publishDate')} AS publish_date FROM comment_records),
marked AS (SELECT *, max(publish_date) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_mark
           FROM events WHERE publish_date IS NOT NULL)
SELECT seq, id, publish_date, high_mark, {whole_minutes_sql('publish_date', 'high_mark')} AS lateness_minutes
FROM marked WHERE high_mark > publish_date + INTERVAL 1 HOUR
"""
