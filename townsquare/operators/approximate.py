"""Distinct counts and quantiles of groups of very unequal sizes.

Commenters are counted in two steps, first reduced to one row per group and
commenter in every task, so a hot group (the post that receives a tenth of all
comments) is spread over all tasks.  Quantiles come from mergeable summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _distinct_commenters(rows: DataFrame, key) -> DataFrame:
    # One row per commenter of a group: most groups are small, where a sketch's single collision already shows.
    pairs = rows.groupBy(key, "ownerId").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy(pairs.columns[0]).agg(F.count(F.lit(1)).alias("commenters"), F.sum("n").alias("comments"))


def approx_distinct_commenters_daily(comments: DataFrame) -> DataFrame:
    """Distinct commenters and exact comments per day."""
    rows = comments.filter(F.col("ownerId").isNotNull() & F.col("publishDate").isNotNull())
    return _distinct_commenters(rows, F.to_date("publishDate").alias("day")).select("day", "commenters", "comments")


def approx_distinct_commenters_per_post(comments: DataFrame) -> DataFrame:
    """Distinct commenters and exact comments per post value."""
    rows = comments.filter(F.col("ownerId").isNotNull() & F.col("post").isNotNull())
    return _distinct_commenters(rows, F.col("post")).select("post", "commenters", "comments")


def approx_likes_quantiles(posts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of likes per posting month."""
    q = F.percentile_approx("likes", [0.5, 0.9, 0.99], accuracy)
    return (
        posts.filter(F.col("likes").isNotNull() & F.col("publishDate").isNotNull())
        .groupBy(F.trunc("publishDate", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("posts"), q.alias("q"))
        .select("month", "posts", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )
