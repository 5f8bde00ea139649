"""The table behind an activity dashboard: totals by country and month at every level."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from townsquare.operators.analytics import with_folded_key
from townsquare.operators.cleaning import CLEAN_TABLES_SQL

#: Levels by the number that tells which grouping columns are summed over.
LEVELS = ("country_month", "country", "month", "all")


def country_labels(users: DataFrame) -> DataFrame:
    """Each spelling of a country with its group's label, the smallest of those that are equal without case and accents."""
    spellings = with_folded_key(users.filter(F.col("loc_country").isNotNull()).select("loc_country").distinct(), "loc_country", "key")
    return spellings.join(spellings.groupBy("key").agg(F.min("loc_country").alias("country")), "key").select("loc_country", "country")


def activity_dashboard(users: DataFrame, posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Posts, comments, likes and active users by country of the user and month, with all subtotals.

    Items are first summed up per user and month, so each passes one shuffle
    before the levels are formed.  ``level`` tells a group of users without a
    country from a total over countries.
    """
    month = F.trunc("publishDate", "month").alias("month")
    items = posts.select("ownerId", month, F.lit(1).alias("posts"), F.lit(0).alias("comments"), F.coalesce("likes", F.lit(0)).alias("likes")).unionByName(
        comments.select("ownerId", month, F.lit(0).alias("posts"), F.lit(1).alias("comments"), F.lit(0).cast("bigint").alias("likes")))
    sums = [F.sum(c).alias(c) for c in ("posts", "comments", "likes")]
    per_user = items.filter(F.col("ownerId").isNotNull() & F.col("month").isNotNull()).groupBy("ownerId", "month").agg(*sums)
    placed = per_user.join(users.select(F.col("id").alias("ownerId"), "loc_country"), "ownerId").join(country_labels(users), "loc_country", "left")
    country, month = F.col("country"), F.col("month")
    levels = placed.groupingSets([[country, month], [country], [month], []], country, month).agg(
        F.grouping_id().cast("int").alias("summed"), *sums, F.count_distinct("ownerId").alias("active_users"))
    return levels.select(F.get(F.array(*map(F.lit, LEVELS)), F.col("summed")).alias("level"), "country", "month", "posts", "comments", "likes", "active_users")


# Reference SQL (DuckDB, over the landed tables as views of the same names).
ACTIVITY_DASHBOARD_SQL = f"""
WITH {CLEAN_TABLES_SQL},
places AS (SELECT id, min(loc_country COLLATE "binary") OVER (PARTITION BY lower(strip_accents(loc_country))) AS country FROM clean_users),
items AS (
  SELECT country, CAST(date_trunc('month', publishDate) AS DATE) AS month, ownerId, is_post, likes
  FROM (SELECT ownerId, publishDate, 1 AS is_post, coalesce(likes, 0) AS likes FROM clean_posts
        UNION ALL SELECT ownerId, publishDate, 0, 0 FROM clean_comments)
  JOIN places ON places.id = ownerId WHERE publishDate IS NOT NULL)
SELECT 'country_month' AS level, country, month, CAST(sum(is_post) AS BIGINT) AS posts, CAST(sum(1 - is_post) AS BIGINT) AS comments,
       CAST(sum(likes) AS BIGINT) AS likes, count(DISTINCT ownerId) AS active_users FROM items GROUP BY country, month
UNION ALL SELECT 'country', country, NULL, sum(is_post), sum(1 - is_post), sum(likes), count(DISTINCT ownerId) FROM items GROUP BY country
UNION ALL SELECT 'month', NULL, month, sum(is_post), sum(1 - is_post), sum(likes), count(DISTINCT ownerId) FROM items GROUP BY month
UNION ALL SELECT 'all', NULL, NULL, sum(is_post), sum(1 - is_post), sum(likes), count(DISTINCT ownerId) FROM items HAVING count(*) > 0
"""
