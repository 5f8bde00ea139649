"""Analytical reports over the clean users, posts and comments.

Every function takes clean DataFrames (see :mod:`townsquare.operators.cleaning`)
and returns a DataFrame; nothing is collected to the driver.

Scale notes
-----------
Authorship and commenting are skewed (one author or one post can hold a large
share of rows), so wherever the semantics allow, rows are aggregated on the
map side *before* they meet a join: post counts per (owner, day) before joining
users, the earliest comment per owner before joining users.  The user table
grows with the data and is never forced into a broadcast; adaptive execution
picks broadcast or sort-merge joins from runtime sizes and splits skewed join
partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from townsquare.functions.text import (
    comma_slots,
    fold_accents,
    json_text,
    normalize_tag,
    strip_json_chars,
)
from townsquare.functions.timestamps import whole_minutes_between, whole_minutes_sql
from townsquare.operators.cleaning import CLEAN_TABLES_SQL


def daily_new_users(users: DataFrame) -> DataFrame:
    """Registrations per calendar day; a NULL registerDate is its own group."""
    return (
        users.groupBy(F.to_date("registerDate").alias("date_added"))
        .agg(F.count(F.lit(1)).alias("new_users"))
    )


def exact_mean(value: Column, weight: Column | None = None) -> Column:
    """Aggregate: exact weighted mean of whole numbers, rounded to 4 decimals.

    Summing exact decimals keeps the mean free of floating-point drift; no
    rows give NULL.
    """
    w = weight if weight is not None else F.lit(1)
    total = F.sum(value.cast("decimal(38,0)") * w)
    count = F.sum(F.when(value.isNotNull(), w).cast("decimal(38,0)"))
    return F.round(total / count, 4).cast("double")


def mean_minutes(minutes: DataFrame, column: str = "minutes", weight: str | None = None) -> DataFrame:
    """One-row exact mean of whole minutes as ``avg_minutes``."""
    w = F.col(weight) if weight else None
    return minutes.agg(exact_mean(F.col(column), w).alias("avg_minutes"))


def avg_comment_gap(users: DataFrame, comments: DataFrame) -> DataFrame:
    """Mean whole minutes of ``registerDate - publishDate`` over all comments."""
    dated = comments.filter(F.col("ownerId").isNotNull() & F.col("publishDate").isNotNull()).select("ownerId", "publishDate")
    reg = users.filter(F.col("registerDate").isNotNull()).select(F.col("id").alias("ownerId"), "registerDate")
    return mean_minutes(dated.join(reg, "ownerId", "inner").select(
        whole_minutes_between(F.col("publishDate"), F.col("registerDate")).alias("minutes")))


def avg_time_to_first_comment(users: DataFrame, comments: DataFrame) -> DataFrame:
    """Mean whole minutes from registration to each commenter's first comment."""
    first = (
        comments.filter(F.col("ownerId").isNotNull() & F.col("publishDate").isNotNull())
        .groupBy("ownerId")
        .agg(F.min("publishDate").alias("first_comment"))
    )
    reg = users.filter(F.col("registerDate").isNotNull()).select(
        F.col("id").alias("ownerId"), "registerDate"
    )
    minutes = first.join(reg, "ownerId", "inner").select(
        whole_minutes_between(F.col("registerDate"), F.col("first_comment")).alias("minutes")
    )
    return mean_minutes(minutes)


def city_daily_counts(users: DataFrame, posts: DataFrame) -> DataFrame:
    """Posts per (author city spelling, publish day), before city folding.

    Posts are counted per (owner, day) before the join, so a prolific author
    reaches the join as one row per day instead of one per post.
    """
    per_owner_day = (
        posts.filter(F.col("ownerId").isNotNull())
        .groupBy("ownerId", F.to_date("publishDate").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    cities = users.select(F.col("id").alias("ownerId"), F.col("loc_city").alias("spelling"))
    return (
        per_owner_day.join(cities, "ownerId", "inner")
        .groupBy("spelling", "day")
        .agg(F.sum("n").alias("n"))
    )


def with_folded_key(df: DataFrame, column: str, key: str) -> DataFrame:
    """Add ``key``, the case- and accent-folded form of ``column``.

    The Python fold runs once per distinct spelling (a small set), and the
    result is joined back; adaptive execution broadcasts that small mapping.
    NULL spellings keep a NULL key.
    """
    spellings = df.select(F.col(column).alias("_spelling")).filter(F.col("_spelling").isNotNull()).distinct()
    folded = spellings.select("_spelling", fold_accents(F.col("_spelling")).alias(key))
    return df.join(folded, df[column].eqNullSafe(folded["_spelling"]), "left").drop("_spelling")


def city_daily_posts(users: DataFrame, posts: DataFrame) -> DataFrame:
    """Posts per folded city and day, labelled by the city's smallest spelling.

    The label is taken over all of the city's spellings that have posts, so a
    city carries one label on every day.
    """
    spelled = with_folded_key(city_daily_counts(users, posts), "spelling", "city_key")
    daily = spelled.groupBy("city_key", "day").agg(
        F.min("spelling").alias("label"), F.sum("n").alias("posts")
    )
    per_city = Window.partitionBy("city_key")
    return daily.select(
        "city_key",
        F.min("label").over(per_city).alias("city"),
        "day",
        F.col("posts").cast("bigint").alias("posts"),
    )


def city_peak_daily_posts(users: DataFrame, posts: DataFrame) -> DataFrame:
    """Each city's largest number of posts on one day, busiest first."""
    return (
        city_daily_posts(users, posts)
        .groupBy("city_key")
        .agg(F.min("city").alias("city"), F.max("posts").alias("peak_posts"))
        .select("city", "peak_posts")
        .orderBy(F.desc("peak_posts"), F.asc_nulls_first("city"))
    )


def tag_slots(posts: DataFrame) -> DataFrame:
    """Three comma slots per post from its tags' JSON text, one row per slot."""
    s = strip_json_chars(json_text(F.col("tags")))
    return posts.select(F.explode(comma_slots(s)).alias("slot"))


def tag_frequency_slots(posts: DataFrame) -> DataFrame:
    """Counts of lower-cased slot values, most frequent first."""
    return (
        tag_slots(posts)
        .groupBy(F.lower("slot").alias("tag"))
        .agg(F.count(F.lit(1)).alias("cnt"))
        .orderBy(F.desc("cnt"), F.asc("tag"))
    )


def tag_occurrences(posts: DataFrame, *keep: str) -> DataFrame:
    """One row per tag occurrence, normalized; empty and NULL tags removed."""
    return (
        posts.select(*keep, F.explode("tags").alias("raw_tag"))
        .select(*keep, normalize_tag(F.col("raw_tag")).alias("tag"))
        .filter(F.col("tag").isNotNull() & (F.col("tag") != ""))
    )


def tag_frequency(posts: DataFrame) -> DataFrame:
    """How often each normalized tag occurs, most frequent first."""
    return (
        tag_occurrences(posts)
        .groupBy("tag")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .orderBy(F.desc("cnt"), F.asc("tag"))
    )


def top_k(df: DataFrame, metric: str, key: str, k: int = 10) -> DataFrame:
    """The first ``k`` rows by ``metric`` descending then ``key``, with rank.

    ``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: each task keeps
    its own top ``k`` and only those rows reach the final merge.
    """
    top = df.orderBy(F.desc(metric), F.asc_nulls_first(key)).limit(k)
    w = Window.orderBy(F.desc(metric), F.asc_nulls_first(key))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), key, metric)


def top_tags(posts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent slot tags with their rank."""
    return top_k(tag_frequency_slots(posts), "cnt", "tag", k)


def tags_json_text(posts: DataFrame) -> DataFrame:
    """Each post's tags as JSON text, the form a relational export stores."""
    return posts.select("id", json_text(F.col("tags")).alias("tags_json"))


# Reference SQL (DuckDB, over the landed tables as views of the same names)
# stating what the reports above return; the tests compare the jobs with it.

DAILY_NEW_USERS_SQL = f"""
WITH {CLEAN_TABLES_SQL}
SELECT CAST(registerDate AS DATE) AS date_added, count(*) AS new_users
FROM clean_users GROUP BY 1
"""

AVG_COMMENT_GAP_SQL = f"""
WITH {CLEAN_TABLES_SQL}
SELECT round(avg({whole_minutes_sql('c.publishDate', 'u.registerDate')}), 4) AS avg_minutes
FROM clean_comments c JOIN clean_users u ON c.ownerId = u.id
WHERE c.publishDate IS NOT NULL AND u.registerDate IS NOT NULL
"""

AVG_TIME_TO_FIRST_COMMENT_SQL = f"""
WITH {CLEAN_TABLES_SQL},
firsts AS (SELECT ownerId, min(publishDate) AS first_at FROM clean_comments
           WHERE publishDate IS NOT NULL GROUP BY ownerId)
SELECT round(avg({whole_minutes_sql('u.registerDate', 'f.first_at')}), 4) AS avg_minutes
FROM firsts f JOIN clean_users u ON f.ownerId = u.id
WHERE u.registerDate IS NOT NULL
"""

CITY_DAILY_POSTS_SQL = f"""
WITH {CLEAN_TABLES_SQL},
spelled AS (SELECT u.loc_city AS spelling, lower(strip_accents(u.loc_city)) AS city_key,
                   CAST(p.publishDate AS DATE) AS day
            FROM clean_posts p JOIN clean_users u ON p.ownerId = u.id),
labels AS (SELECT city_key, min(spelling COLLATE "binary") AS city FROM spelled GROUP BY city_key)
SELECT l.city, s.day, count(*) AS posts
FROM spelled s JOIN labels l ON s.city_key IS NOT DISTINCT FROM l.city_key
GROUP BY s.city_key, l.city, s.day
"""

CITY_PEAK_DAILY_POSTS_SQL = f"""
WITH daily AS ({CITY_DAILY_POSTS_SQL})
SELECT city, max(posts) AS peak_posts FROM daily GROUP BY city
ORDER BY peak_posts DESC, city ASC NULLS FIRST
"""

TAG_FREQUENCY_SQL = f"""
WITH {CLEAN_TABLES_SQL},
t AS (SELECT lower(trim(unnest(tags))) AS tag FROM clean_posts)
SELECT tag, count(*) AS cnt FROM t WHERE tag IS NOT NULL AND tag <> ''
GROUP BY tag ORDER BY cnt DESC, tag
"""

TAGS_JSON_TEXT_SQL = f"""
WITH {CLEAN_TABLES_SQL}
SELECT id, coalesce(CAST(to_json(tags) AS VARCHAR), 'null') AS tags_json FROM clean_posts
"""
