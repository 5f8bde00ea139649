"""Tag reports: per day, trending, pairs, likes, frequent sets and heavy hitters.

Tags are normalized (outer spaces removed, lower case) and empty or NULL
elements dropped, as in :func:`townsquare.operators.analytics.tag_occurrences`.
Everything is a grouped aggregation on tag-bearing keys; posts carry at most a
few tags, so the per-post pair and triple expansions stay small per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from townsquare.operators.cleaning import CLEAN_TABLES_SQL
from townsquare.operators.analytics import tag_occurrences


def tag_sets(posts: DataFrame, *keep: str) -> DataFrame:
    """Each post's distinct normalized tags as a sorted array ``tags``; empty sets dropped."""
    norm = F.filter(
        F.transform(F.col("tags"), lambda t: F.lower(F.trim(t))),
        lambda t: t.isNotNull() & (t != ""),
    )
    return (
        posts.select(*keep, F.array_sort(F.array_distinct(norm)).alias("tag_set"))
        .filter(F.size("tag_set") > 0)
    )


def tag_daily_counts(posts: DataFrame) -> DataFrame:
    """Tag occurrences per publish day."""
    return (
        tag_occurrences(posts.filter(F.col("publishDate").isNotNull()), "publishDate")
        .groupBy(F.to_date("publishDate").alias("day"), "tag")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def trending_tags_7d(posts: DataFrame, k: int = 5, days: int = 7) -> DataFrame:
    """The ``k`` tags with most occurrences in the ``days`` days ending each posting day.

    Each (day, tag) count is spread to the following ``days - 1`` dates that
    it falls inside, summed per (window end, tag), and ranked per end day; the
    rank filter is planned as a per-task group limit before the shuffle.
    Window ends are restricted to days that have a dated post.
    """
    daily = tag_daily_counts(posts)
    ends = posts.filter(F.col("publishDate").isNotNull()).select(F.to_date("publishDate").alias("day")).distinct()
    spread = daily.select(
        F.explode(F.sequence(F.col("day"), F.date_add(F.col("day"), days - 1))).alias("day"), "tag", "cnt"
    )
    windowed = (
        spread.join(ends, "day", "left_semi")
        .groupBy("day", "tag")
        .agg(F.sum("cnt").alias("cnt_7d"))
    )
    w = Window.partitionBy("day").orderBy(F.desc("cnt_7d"), F.asc("tag"))
    return (
        windowed.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select("day", "rank", "tag", F.col("cnt_7d").cast("bigint").alias("cnt_7d"))
    )


def _pairs(tag_set):
    """All pairs (a, b), a < b, of a sorted distinct array, as structs."""
    n = F.size(tag_set)
    return F.flatten(F.transform(
        F.sequence(F.lit(0), F.greatest(n - 2, F.lit(-1))),
        lambda i: F.transform(
            F.sequence(i + 1, n - 1),
            lambda j: F.struct(F.element_at(tag_set, i + 1).alias("a"), F.element_at(tag_set, j + 1).alias("b")),
        ),
    ))


def tag_cooccurrence(posts: DataFrame) -> DataFrame:
    """Posts per unordered pair of distinct tags found together."""
    sets = tag_sets(posts).filter(F.size("tag_set") >= 2)
    return (
        sets.select(F.explode(_pairs(F.col("tag_set"))).alias("p"))
        .groupBy(F.col("p.a").alias("tag_a"), F.col("p.b").alias("tag_b"))
        .agg(F.count(F.lit(1)).alias("posts"))
    )


def avg_likes_by_tag(posts: DataFrame) -> DataFrame:
    """Posts per tag (once per post) and their mean likes."""
    return (
        tag_sets(posts, "likes")
        .select("likes", F.explode("tag_set").alias("tag"))
        .groupBy("tag")
        .agg(F.count(F.lit(1)).alias("posts"), F.count("likes").alias("liked_posts"),
             F.avg(F.col("likes").cast("double")).alias("avg_likes"))
    )


def tag_itemsets(posts: DataFrame, min_share: float = 0.01, max_size: int = 3) -> DataFrame:
    """Frequent tag sets of one to three tags (Apriori with candidate pruning).

    Level 1 counts single tags.  Each post then keeps only its frequent tags
    (every subset of a frequent set is frequent), so pairs and triples are
    generated from the short frequent part of each post, and a set is kept
    when its support reaches ``min_share`` of the posts with tags.  The
    frequent single tags are few (at most ``1 / min_share``), so the filter
    is a semi join against a small, bounded table.
    """
    sets = tag_sets(posts, "id")
    # Posts with tags, as a scalar subquery evaluated once per query.
    threshold = sets.agg(F.count(F.lit(1))).scalar() * F.lit(min_share)
    ones = sets.select("id", F.explode("tag_set").alias("tag"))
    single_counts = ones.groupBy("tag").agg(F.count(F.lit(1)).alias("support"))
    frequent_singles = single_counts.filter(
        F.col("support") >= threshold).select("tag", "support")
    kept = (
        ones.join(frequent_singles.select("tag"), "tag", "left_semi")
        .groupBy("id").agg(F.array_sort(F.collect_list("tag")).alias("tag_set"))
    )
    levels = [frequent_singles.select(F.array("tag").alias("items"), F.lit(1).alias("size"), "support")]
    if max_size >= 2:
        pairs = (
            kept.filter(F.size("tag_set") >= 2)
            .select(F.explode(_pairs(F.col("tag_set"))).alias("p"))
            .groupBy(F.array("p.a", "p.b").alias("items")).agg(F.count(F.lit(1)).alias("support"))
        )
        levels.append(pairs.filter(F.col("support") >= threshold)
                      .select("items", F.lit(2).alias("size"), "support"))
    if max_size >= 3:
        triples = (
            kept.filter(F.size("tag_set") >= 3)
            .select(F.explode(_triples(F.col("tag_set"))).alias("items"))
            .groupBy("items").agg(F.count(F.lit(1)).alias("support"))
        )
        levels.append(triples.filter(F.col("support") >= threshold)
                      .select("items", F.lit(3).alias("size"), "support"))
    out = levels[0]
    for level in levels[1:]:
        out = out.unionByName(level)
    return out.select("items", F.col("size").cast("int").alias("size"), F.col("support").cast("bigint").alias("support"))


def _triples(tag_set):
    """All sorted triples of a sorted distinct array, as arrays."""
    n = F.size(tag_set)
    return F.flatten(F.flatten(F.transform(
        F.sequence(F.lit(0), F.greatest(n - 3, F.lit(-1))),
        lambda i: F.transform(
            F.sequence(i + 1, F.greatest(n - 2, i)),
            lambda j: F.transform(
                F.sequence(j + 1, n - 1),
                lambda m: F.array(F.element_at(tag_set, i + 1), F.element_at(tag_set, j + 1),
                                  F.element_at(tag_set, m + 1)),
            ),
        ),
    )))


def frequent_tags_monthly(posts: DataFrame, min_share_pct: int = 2) -> DataFrame:
    """Tags holding at least ``min_share_pct`` percent of a month's tag occurrences.

    Counts per (month, tag) are exact: the partial aggregation already bounds
    what crosses the network by the number of distinct tags per task, so no
    sketch is needed for the counts to be small.  Month totals are one row per
    month and join back as a broadcast of bounded size.
    """
    monthly = (
        tag_occurrences(posts.filter(F.col("publishDate").isNotNull()), "publishDate")
        .groupBy(F.trunc("publishDate", "month").alias("month"), "tag")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    totals = monthly.groupBy("month").agg(F.sum("cnt").alias("m"))
    return (
        monthly.join(totals, "month", "inner")
        .filter(F.col("cnt") * 100 >= F.col("m") * min_share_pct)
        .select("month", "tag", "cnt")
    )


# Reference SQL (DuckDB, over the landed tables as views of the same names)
# stating what the reports above return; the tests compare the jobs with it.

_TAG_ROWS_SQL = """tag_rows AS (
  SELECT id, likes, publishDate, tag FROM (
    SELECT id, likes, publishDate, lower(trim(unnest(tags))) AS tag FROM clean_posts)
  WHERE tag IS NOT NULL AND tag <> '')"""

TAG_DAILY_COUNTS_SQL = f"""
WITH {CLEAN_TABLES_SQL}, {_TAG_ROWS_SQL}
SELECT CAST(publishDate AS DATE) AS day, tag, count(*) AS cnt FROM tag_rows
WHERE publishDate IS NOT NULL GROUP BY 1, 2
"""

TRENDING_TAGS_7D_SQL = f"""
WITH daily AS ({TAG_DAILY_COUNTS_SQL}),
{CLEAN_TABLES_SQL},
days AS (SELECT DISTINCT CAST(publishDate AS DATE) AS day FROM clean_posts WHERE publishDate IS NOT NULL),
w AS (SELECT days.day, daily.tag, sum(daily.cnt) AS cnt_7d FROM days JOIN daily
      ON daily.day BETWEEN days.day - INTERVAL 6 DAY AND days.day GROUP BY 1, 2),
r AS (SELECT day, row_number() OVER (PARTITION BY day ORDER BY cnt_7d DESC, tag) AS rank, tag, cnt_7d FROM w)
SELECT day, CAST(rank AS INTEGER) AS rank, tag, CAST(cnt_7d AS BIGINT) AS cnt_7d FROM r WHERE rank <= 5
"""

TAG_COOCCURRENCE_SQL = f"""
WITH {CLEAN_TABLES_SQL}, {_TAG_ROWS_SQL},
s AS (SELECT DISTINCT id, tag FROM tag_rows)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS posts FROM s a JOIN s b ON a.id = b.id AND a.tag < b.tag
GROUP BY 1, 2
"""

AVG_LIKES_BY_TAG_SQL = f"""
WITH {CLEAN_TABLES_SQL}, {_TAG_ROWS_SQL},
s AS (SELECT DISTINCT id, likes, tag FROM tag_rows)
SELECT tag, count(*) AS posts, count(likes) AS liked_posts, avg(likes) AS avg_likes FROM s GROUP BY tag
"""
