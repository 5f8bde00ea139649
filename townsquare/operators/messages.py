"""Reports on comment messages and commenting behaviour.

* sessions of a user's comments separated by silence,
* copy-pasted messages used by many users,
* near-duplicate messages by word-set similarity (MinHash LSH, verified exactly),
* comments their post's own author wrote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from townsquare.operators.cleaning import CLEAN_TABLES_SQL
from townsquare.session import scratch_table


def message_form(col: Column) -> Column:
    """A message's normal form: white space runs made one space, trimmed, lower case."""
    return F.lower(F.trim(F.regexp_replace(col, r"\s+", " ")))


def comment_sessions(comments: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions of each user's comments, split where the silence exceeds ``gap_minutes``.

    Two passes keep a very active user from landing in one sort: sessions are
    first cut inside each (user, day), which bounds every window by one day
    of one user's comments; the much fewer day-level sessions are then stitched
    per user where the silence across midnight is short enough.
    """
    gap = F.expr(f"INTERVAL {gap_minutes} MINUTES")
    rows = comments.filter(F.col("ownerId").isNotNull() & F.col("publishDate").isNotNull()).select(
        F.col("ownerId").alias("owner_id"), F.col("publishDate").alias("at"), F.to_date("publishDate").alias("day"))
    w_day = Window.partitionBy("owner_id", "day").orderBy("at")
    local = (
        rows.withColumn("_new", F.coalesce((F.col("at") - F.lag("at").over(w_day)) > gap, F.lit(True)).cast("int"))
        .withColumn("_sid", F.sum("_new").over(w_day.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("owner_id", "day", "_sid")
        .agg(F.min("at").alias("start"), F.max("at").alias("end"), F.count(F.lit(1)).alias("n"))
    )
    w_user = Window.partitionBy("owner_id").orderBy("start")
    return (
        local.withColumn("_new", F.coalesce((F.col("start") - F.lag("end").over(w_user)) > gap, F.lit(True)).cast("int"))
        .withColumn("_sid", F.sum("_new").over(w_user.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("owner_id", "_sid")
        .agg(F.min("start").alias("session_start"), F.max("end").alias("session_end"),
             F.sum("n").cast("bigint").alias("comments"))
        .select("owner_id", "session_start", "session_end", "comments")
    )


def copy_paste_messages(comments: DataFrame, min_owners: int = 5) -> DataFrame:
    """Normal-form messages written by at least ``min_owners`` distinct users."""
    return (
        comments.select(message_form(F.col("message")).alias("message"), "ownerId", "publishDate")
        .filter(F.col("message").isNotNull() & (F.col("message") != ""))
        .groupBy("message")
        .agg(F.count_distinct("ownerId").alias("owners"), F.count(F.lit(1)).alias("comments"),
             F.min("publishDate").alias("first_seen"))
        .filter(F.col("owners") >= min_owners)
        .select("message", F.col("owners").cast("bigint").alias("owners"), "comments", "first_seen")
    )


def word_sets(comments: DataFrame, min_words: int = 5) -> DataFrame:
    """Distinct message forms with their distinct word sets (at least ``min_words`` words)."""
    forms = (
        comments.select(message_form(F.col("message")).alias("form"))
        .filter(F.col("form").isNotNull() & (F.col("form") != ""))
        .distinct()
    )
    return forms.select("form", F.array_distinct(F.split("form", " ")).alias("words")).filter(
        F.size("words") >= min_words)


def near_duplicate_messages(comments: DataFrame, threshold: float = 0.8, bands: int = 20,
                            rows_per_band: int = 5) -> DataFrame:
    """Pairs of distinct message forms whose word sets have Jaccard similarity >= threshold.

    MinHash signatures of ``bands * rows_per_band`` hashes are built with
    built-in ``xxhash64`` over each form's words, row by row, so a task holds one
    form at a time.  Forms sharing any band become candidates, and every
    candidate is verified with its exact Jaccard similarity.  With 20 bands of 5
    rows a pair at similarity 0.8 is missed with probability below 0.1%.
    """
    sets = scratch_table(comments.sparkSession, "word-sets", word_sets(comments).withColumn("n", F.monotonically_increasing_id()))

    def least(i: Column) -> Column:
        return F.array_min(F.transform("words", lambda w: F.xxhash64(i, w)))

    def bucket(band: Column) -> Column:
        hashes = F.transform(F.sequence(band * rows_per_band, (band + 1) * rows_per_band - 1), least)
        return F.xxhash64(band, hashes)

    # Forms go by their numbers until candidates are known.
    buckets = sets.select("n", F.explode(F.transform(F.sequence(F.lit(0), F.lit(bands - 1)), bucket)).alias("bucket"))
    candidates = buckets.withColumnRenamed("n", "a").join(buckets.withColumnRenamed("n", "b"), "bucket").filter("a < b").select("a", "b").distinct()
    first, second = (sets.select(F.col("n").alias(n), F.col("form").alias(f"form_{n}"), F.col("words").alias(f"words_{n}")) for n in ("a", "b"))
    scored = candidates.join(first, "a").join(second, "b").select(
        F.least("form_a", "form_b").alias("message_a"), F.greatest("form_a", "form_b").alias("message_b"),
        (F.size(F.array_intersect("words_a", "words_b")) / F.size(F.array_union("words_a", "words_b"))).alias("similarity"))
    return scored.filter(F.col("similarity") >= threshold)


def self_comments(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Posts with comments by their own author: self and all comment counts.

    Comments are counted per (post, commenter) first, so the busiest post
    reaches the join as one row per distinct commenter.
    """
    per_commenter = (
        comments.filter(F.col("post").isNotNull())
        .groupBy(F.col("post").alias("post_id"), "ownerId")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    authors = posts.select(F.col("id").alias("post_id"), F.col("ownerId").alias("owner_id"))
    return (
        per_commenter.join(authors, "post_id", "inner")
        .groupBy("post_id", "owner_id")
        .agg(F.sum(F.when(F.col("ownerId") == F.col("owner_id"), F.col("n")).otherwise(0)).alias("self_comments"),
             F.sum("n").alias("all_comments"))
        .filter(F.col("self_comments") > 0)
        .select("post_id", "owner_id", F.col("self_comments").cast("bigint").alias("self_comments"),
                F.col("all_comments").cast("bigint").alias("all_comments"))
    )


# Reference SQL (DuckDB, over the landed tables as views of the same names)
# stating what the reports above return; the tests compare the jobs with it.

COMMENT_SESSIONS_SQL = f"""
WITH {CLEAN_TABLES_SQL},
c AS (SELECT ownerId, publishDate,
             CASE WHEN lag(publishDate) OVER (PARTITION BY ownerId ORDER BY publishDate) IS NULL
                    OR publishDate - lag(publishDate) OVER (PARTITION BY ownerId ORDER BY publishDate)
                       > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new_session
      FROM clean_comments WHERE ownerId IS NOT NULL AND publishDate IS NOT NULL),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY ownerId ORDER BY publishDate
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM c)
SELECT ownerId AS owner_id, min(publishDate) AS session_start, max(publishDate) AS session_end,
       count(*) AS comments
FROM s GROUP BY ownerId, sid
"""

COPY_PASTE_MESSAGES_SQL = f"""
WITH {CLEAN_TABLES_SQL},
f AS (SELECT lower(trim(regexp_replace(message, '\\s+', ' ', 'g'))) AS form, ownerId, publishDate
      FROM clean_comments)
SELECT form AS message, count(DISTINCT ownerId) AS owners, count(*) AS comments, min(publishDate) AS first_seen
FROM f WHERE form IS NOT NULL AND form <> '' GROUP BY form HAVING count(DISTINCT ownerId) >= 5
"""

SELF_COMMENTS_SQL = f"""
WITH {CLEAN_TABLES_SQL}
SELECT p.id AS post_id, p.ownerId AS owner_id,
       count(*) FILTER (WHERE c.ownerId = p.ownerId) AS self_comments, count(*) AS all_comments
FROM clean_posts p JOIN clean_comments c ON c.post = p.id
GROUP BY p.id, p.ownerId HAVING count(*) FILTER (WHERE c.ownerId = p.ownerId) > 0
"""
