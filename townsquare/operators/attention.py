"""Where attention goes: bursts of comments, and home feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from townsquare.operators.cleaning import CLEAN_TABLES_SQL
from townsquare.session import scratch_table

HOUR = 3600


def comment_bursts(posts: DataFrame, comments: DataFrame, seconds: int = HOUR) -> DataFrame:
    """For every commented post the ``seconds`` from one of its comments on in which it drew the most.

    Comments are first counted per post and second.  A post's seconds are dealt
    out by stretches of ``seconds``, each with a copy of the next stretch, since
    a window that begins in one ends in the other at the latest.  So a post
    that draws a large part of all comments is worked on by many tasks.
    """
    second = F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("publishDate"))
    per_second = (comments.filter(F.col("publishDate").isNotNull()).groupBy(F.col("post").alias("post_id"), "publishDate")
                  .agg(F.count(F.lit(1)).alias("n")).join(posts.select(F.col("id").alias("post_id")), "post_id", "left_semi")
                  .withColumn("second", second).withColumn("own", F.floor(F.col("second") / seconds)))
    dealt = per_second.withColumn("stretch", F.explode(F.array("own", F.col("own") - 1)))
    ahead = Window.partitionBy("post_id", "stretch").orderBy("second").rangeBetween(0, seconds - 1)
    held = dealt.withColumn("held", F.sum("n").over(ahead)).filter(F.col("own") == F.col("stretch"))
    best = F.struct("held", -F.col("second"))
    return held.groupBy("post_id").agg(F.max_by("publishDate", best).alias("burst_start"), F.max("held").alias("burst_comments"), F.sum("n").alias("all_comments"))


def user_feeds(posts: DataFrame, comments: DataFrame, length: int = 10) -> DataFrame:
    """Each user's feed: the latest posts of authors they have commented on, without posts they have commented on.

    Of an author with c posts that the user has commented on, the latest
    ``length`` + c hold all that can be in the feed.  Where c is at most
    ``length``, as for nearly all, the author's latest posts are joined as one row,
    and the user's own are taken out of it.  For larger c the posts are joined one
    by one, by author and place, which makes at most two rows per comment.
    """
    own = posts.filter(F.col("ownerId").isNotNull()).select(F.col("id").alias("post_id"), F.col("ownerId").alias("author_id"), "publishDate")
    said = comments.filter(F.col("ownerId").isNotNull()).select(F.col("ownerId").alias("user_id"), F.col("post").alias("post_id")).distinct()
    seen = scratch_table(posts.sparkSession, "commented-posts", said.join(own.select("post_id", "author_id"), "post_id").filter(F.col("user_id") != F.col("author_id")))
    latest = (F.desc("publishDate"), F.asc("post_id"))
    placed = scratch_table(posts.sparkSession, "placed-posts", own.filter(F.col("publishDate").isNotNull()).withColumn(
        "place", F.row_number().over(Window.partitionBy("author_id").orderBy(*latest))))
    followed = seen.groupBy("user_id", "author_id").agg(F.count(F.lit(1)).alias("n"), F.collect_list("post_id").alias("seen"))

    post = F.struct("place", "post_id", "publishDate")
    recent = placed.filter(F.col("place") <= 2 * length).groupBy("author_id").agg(F.sort_array(F.collect_list(post)).alias("posts"))
    unseen = F.slice(F.filter("posts", lambda p: ~F.array_contains("seen", p.post_id)), 1, length)
    few = followed.filter(F.col("n") <= length).join(recent, "author_id").select("user_id", "author_id", unseen.alias("posts"))

    many = seen.groupBy("user_id", "author_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > length)
    wanted = many.select("user_id", "author_id", F.explode(F.sequence(F.lit(1), F.col("n").cast("int") + length)).alias("place"))
    fresh = wanted.join(placed, ["author_id", "place"]).join(seen.select("user_id", "post_id"), ["user_id", "post_id"], "left_anti")

    # Posts of one author travel to the user's feed in one row.
    offered = few.union(fresh.select("user_id", "author_id", F.array(post))).repartition("user_id").select("user_id", "author_id", F.inline("posts")).drop("place")
    return offered.withColumn("place", F.row_number().over(Window.partitionBy("user_id").orderBy(*latest))).filter(
        F.col("place") <= length).select("user_id", "place", "post_id", "author_id", "publishDate")


# Reference SQL (DuckDB, over the landed tables as views of the same names).
COMMENT_BURSTS_SQL = f"""
WITH {CLEAN_TABLES_SQL},
c AS (SELECT post, publishDate FROM clean_comments WHERE publishDate IS NOT NULL AND post IN (SELECT id FROM clean_posts)),
held AS (SELECT *, count(*) OVER (PARTITION BY post ORDER BY publishDate RANGE BETWEEN CURRENT ROW AND INTERVAL 3599 SECONDS FOLLOWING) AS n FROM c)
SELECT post AS post_id, arg_min(publishDate, (-n, publishDate)) AS burst_start, max(n) AS burst_comments, count(*) AS all_comments
FROM held GROUP BY post
"""

USER_FEEDS_SQL = f"""
WITH {CLEAN_TABLES_SQL},
follows AS (SELECT DISTINCT c.ownerId AS user_id, p.ownerId AS author_id FROM clean_comments c JOIN clean_posts p ON c.post = p.id
            WHERE c.ownerId <> p.ownerId)
SELECT user_id, row_number() OVER w AS place, p.id AS post_id, author_id, publishDate
FROM follows JOIN clean_posts p ON p.ownerId = author_id
WHERE publishDate IS NOT NULL AND NOT EXISTS (SELECT 1 FROM clean_comments c WHERE c.ownerId = user_id AND c.post = p.id)
WINDOW w AS (PARTITION BY user_id ORDER BY publishDate DESC, p.id)
QUALIFY place <= 10
"""
