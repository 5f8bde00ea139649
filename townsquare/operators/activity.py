"""Per-post, per-user and per-day activity reports over the clean tables.

As in :mod:`townsquare.operators.analytics`, rows are aggregated per key before
joins so a very busy post or author never sends all its rows through one join
task; the partial (map-side) aggregation collapses them first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from townsquare.functions.timestamps import whole_minutes_between, whole_minutes_sql
from townsquare.operators.analytics import exact_mean, top_k
from townsquare.operators.cleaning import CLEAN_TABLES_SQL


def comments_per_post(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Number of comments on every post, zero included."""
    counts = (
        comments.filter(F.col("post").isNotNull())
        .groupBy(F.col("post").alias("post_id"))
        .agg(F.count(F.lit(1)).alias("comments"))
    )
    return (
        posts.select(F.col("id").alias("post_id"))
        .join(counts, "post_id", "left")
        .select("post_id", F.coalesce("comments", F.lit(0)).cast("bigint").alias("comments"))
    )


def top_commented_posts(posts: DataFrame, comments: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` posts with the most comments, with rank and author."""
    per_post = comments_per_post(posts, comments)
    top = top_k(per_post, "comments", "post_id", k)
    owners = posts.select(F.col("id").alias("post_id"), F.col("ownerId").alias("owner_id"))
    return top.join(owners, "post_id", "left").select("rank", "post_id", "owner_id", "comments")


def user_activity_summary(users: DataFrame, posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Per user: posts, comments, likes received and the span of activity."""
    post_stats = posts.groupBy(F.col("ownerId").alias("user_id")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum("likes").alias("likes"),
        F.min("publishDate").alias("p_first"),
        F.max("publishDate").alias("p_last"),
    )
    comment_stats = comments.groupBy(F.col("ownerId").alias("user_id")).agg(
        F.count(F.lit(1)).alias("comments"),
        F.min("publishDate").alias("c_first"),
        F.max("publishDate").alias("c_last"),
    )
    return (
        users.select(F.col("id").alias("user_id"))
        .join(post_stats, "user_id", "left")
        .join(comment_stats, "user_id", "left")
        .select(
            "user_id",
            F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts"),
            F.coalesce("comments", F.lit(0)).cast("bigint").alias("comments"),
            F.coalesce("likes", F.lit(0)).cast("bigint").alias("likes"),
            F.least("p_first", "c_first").alias("first_activity"),
            F.greatest("p_last", "c_last").alias("last_activity"),
        )
    )


def dated_items(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """``(kind, ownerId, publishDate)`` of every dated post and comment."""
    p = posts.select(F.lit("post").alias("kind"), "ownerId", "publishDate")
    c = comments.select(F.lit("comment").alias("kind"), "ownerId", "publishDate")
    return p.unionByName(c).filter(F.col("publishDate").isNotNull())


def daily_active_users(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Distinct users who posted or commented, per day."""
    per_user_day = (
        dated_items(posts, comments)
        .filter(F.col("ownerId").isNotNull())
        .groupBy(F.to_date("publishDate").alias("day"), "ownerId")
        .agg(
            F.max((F.col("kind") == "post").cast("int")).alias("posted"),
            F.max((F.col("kind") == "comment").cast("int")).alias("commented"),
        )
    )
    return per_user_day.groupBy("day").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.sum("posted").cast("bigint").alias("posters"),
        F.sum("commented").cast("bigint").alias("commenters"),
    )


def iso_weekday(ts: Column) -> Column:
    """Weekday 1 (Monday) to 7 (Sunday)."""
    return ((F.dayofweek(ts) + 5) % 7 + 1).cast("int")


def hourly_activity_heatmap(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Posts and comments by weekday and UTC hour."""
    items = dated_items(posts, comments)
    return items.groupBy(
        "kind",
        iso_weekday(F.col("publishDate")).alias("weekday"),
        F.hour("publishDate").cast("int").alias("hour"),
    ).agg(F.count(F.lit(1)).alias("n"))


def post_first_response(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """When each commented post got its first dated comment, and how soon."""
    first = (
        comments.filter(F.col("publishDate").isNotNull() & F.col("post").isNotNull())
        .groupBy(F.col("post").alias("post_id"))
        .agg(F.min("publishDate").alias("first_comment_at"))
    )
    return (
        posts.select(F.col("id").alias("post_id"), "publishDate")
        .join(first, "post_id", "inner")
        .select(
            "post_id",
            "first_comment_at",
            whole_minutes_between(F.col("publishDate"), F.col("first_comment_at")).alias("minutes"),
        )
    )


def time_to_first_post(users: DataFrame, posts: DataFrame) -> DataFrame:
    """Users who posted, and mean whole minutes from registration to first post."""
    first = (
        posts.filter(F.col("ownerId").isNotNull() & F.col("publishDate").isNotNull())
        .groupBy("ownerId")
        .agg(F.min("publishDate").alias("first_post"))
    )
    reg = users.filter(F.col("registerDate").isNotNull()).select(
        F.col("id").alias("ownerId"), "registerDate"
    )
    minutes = first.join(reg, "ownerId", "inner").select(
        whole_minutes_between(F.col("registerDate"), F.col("first_post")).alias("minutes")
    )
    return minutes.agg(
        F.count(F.lit(1)).alias("users"), exact_mean(F.col("minutes")).alias("avg_minutes")
    )


def registration_cumulative(users: DataFrame) -> DataFrame:
    """Daily registrations with the running total.

    The running total is a window over one row per calendar day; the number of
    days is bounded by the date range, not by the number of users.
    """
    daily = (
        users.filter(F.col("registerDate").isNotNull())
        .groupBy(F.to_date("registerDate").alias("day"))
        .agg(F.count(F.lit(1)).alias("new_users"))
    )
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("day", "new_users", F.sum("new_users").over(w).cast("bigint").alias("total_users"))


def post_likes_rank_daily(posts: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most liked posts of each publish day.

    The rank filter plans as ``WindowGroupLimit``, which keeps only ``k`` rows
    per day in each task before the shuffle, so a busy day does not pile up.
    """
    w = Window.partitionBy("day").orderBy(F.desc("likes"), F.asc("post_id"))
    return (
        posts.filter(F.col("likes").isNotNull() & F.col("publishDate").isNotNull())
        .select(F.to_date("publishDate").alias("day"), F.col("id").alias("post_id"), "likes")
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select("day", "rank", "post_id", "likes")
    )


# Reference SQL (DuckDB, over the landed tables as views of the same names)
# stating what the reports above return; the tests compare the jobs with it.

COMMENTS_PER_POST_SQL = f"""
WITH {CLEAN_TABLES_SQL},
n AS (SELECT post, count(*) AS c FROM clean_comments GROUP BY post)
SELECT p.id AS post_id, coalesce(n.c, 0) AS comments
FROM clean_posts p LEFT JOIN n ON n.post = p.id
"""

TOP_COMMENTED_POSTS_SQL = f"""
WITH {CLEAN_TABLES_SQL},
n AS (SELECT post, count(*) AS c FROM clean_comments GROUP BY post),
cp AS (SELECT p.id AS post_id, p.ownerId AS owner_id, coalesce(n.c, 0) AS comments
       FROM clean_posts p LEFT JOIN n ON n.post = p.id)
SELECT CAST(row_number() OVER (ORDER BY comments DESC, post_id) AS INTEGER) AS rank,
       post_id, owner_id, comments
FROM cp ORDER BY comments DESC, post_id LIMIT 10
"""

USER_ACTIVITY_SUMMARY_SQL = f"""
WITH {CLEAN_TABLES_SQL},
p AS (SELECT ownerId, count(*) AS posts, coalesce(sum(likes), 0) AS likes,
             min(publishDate) AS f, max(publishDate) AS l FROM clean_posts GROUP BY ownerId),
c AS (SELECT ownerId, count(*) AS comments, min(publishDate) AS f, max(publishDate) AS l
      FROM clean_comments GROUP BY ownerId)
SELECT u.id AS user_id, coalesce(p.posts, 0) AS posts, coalesce(c.comments, 0) AS comments,
       CAST(coalesce(p.likes, 0) AS BIGINT) AS likes,
       CASE WHEN p.f IS NULL THEN c.f WHEN c.f IS NULL THEN p.f ELSE least(p.f, c.f) END AS first_activity,
       CASE WHEN p.l IS NULL THEN c.l WHEN c.l IS NULL THEN p.l ELSE greatest(p.l, c.l) END AS last_activity
FROM clean_users u LEFT JOIN p ON p.ownerId = u.id LEFT JOIN c ON c.ownerId = u.id
"""

DAILY_ACTIVE_USERS_SQL = f"""
WITH {CLEAN_TABLES_SQL},
a AS (SELECT CAST(publishDate AS DATE) AS day, ownerId, 'post' AS kind FROM clean_posts
      WHERE ownerId IS NOT NULL AND publishDate IS NOT NULL
      UNION ALL
      SELECT CAST(publishDate AS DATE), ownerId, 'comment' FROM clean_comments
      WHERE ownerId IS NOT NULL AND publishDate IS NOT NULL)
SELECT day, count(DISTINCT ownerId) AS active_users,
       count(DISTINCT ownerId) FILTER (WHERE kind = 'post') AS posters,
       count(DISTINCT ownerId) FILTER (WHERE kind = 'comment') AS commenters
FROM a GROUP BY day
"""

HOURLY_ACTIVITY_HEATMAP_SQL = f"""
WITH {CLEAN_TABLES_SQL},
a AS (SELECT 'post' AS kind, publishDate AS t FROM clean_posts WHERE publishDate IS NOT NULL
      UNION ALL
      SELECT 'comment', publishDate FROM clean_comments WHERE publishDate IS NOT NULL)
SELECT kind, CAST(isodow(t) AS INTEGER) AS weekday, CAST(hour(t) AS INTEGER) AS hour, count(*) AS n
FROM a GROUP BY ALL
"""

POST_FIRST_RESPONSE_SQL = f"""
WITH {CLEAN_TABLES_SQL},
f AS (SELECT post, min(publishDate) AS first_at FROM clean_comments
      WHERE publishDate IS NOT NULL GROUP BY post)
SELECT p.id AS post_id, f.first_at AS first_comment_at,
       {whole_minutes_sql('p.publishDate', 'f.first_at')} AS minutes
FROM clean_posts p JOIN f ON f.post = p.id
"""

TIME_TO_FIRST_POST_SQL = f"""
WITH {CLEAN_TABLES_SQL},
f AS (SELECT ownerId, min(publishDate) AS first_at FROM clean_posts
      WHERE publishDate IS NOT NULL GROUP BY ownerId),
m AS (SELECT {whole_minutes_sql('u.registerDate', 'f.first_at')} AS minutes
      FROM clean_users u JOIN f ON f.ownerId = u.id WHERE u.registerDate IS NOT NULL)
SELECT count(*) AS users, round(avg(minutes), 4) AS avg_minutes FROM m
"""

REGISTRATION_CUMULATIVE_SQL = f"""
WITH {CLEAN_TABLES_SQL},
d AS (SELECT CAST(registerDate AS DATE) AS day, count(*) AS new_users FROM clean_users
      WHERE registerDate IS NOT NULL GROUP BY 1)
SELECT day, new_users, CAST(sum(new_users) OVER (ORDER BY day) AS BIGINT) AS total_users FROM d
"""

POST_LIKES_RANK_DAILY_SQL = f"""
WITH {CLEAN_TABLES_SQL},
r AS (SELECT CAST(publishDate AS DATE) AS day,
             row_number() OVER (PARTITION BY CAST(publishDate AS DATE) ORDER BY likes DESC, id) AS rank,
             id AS post_id, likes
      FROM clean_posts WHERE likes IS NOT NULL AND publishDate IS NOT NULL)
SELECT day, CAST(rank AS INTEGER) AS rank, post_id, likes FROM r WHERE rank <= 3
"""
