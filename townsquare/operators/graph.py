"""The interaction graph: who comments on whose posts.

Edges run from a commenter to the author of the post commented on.  Comments
are reduced to one row per (post, commenter) before they meet the posts, so
the very busy post reaches the join as one row per distinct commenter.

The iterative algorithms (PageRank, connected components) keep their state as
DataFrames, cache each round, and cut the lineage with ``checkpoint()`` into
the session's shared checkpoint folder, so a lost executor recomputes at
most a few rounds and query plans do not grow with the number of rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from townsquare.operators.cleaning import CLEAN_TABLES_SQL
from townsquare.session import checkpoint_dir, scratch_table


def interaction_edges(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Weighted edges (src commenter, dst author) with first and last comment time."""
    per_post = (
        comments.filter(F.col("post").isNotNull() & F.col("ownerId").isNotNull())
        .groupBy("post", F.col("ownerId").alias("src"))
        .agg(F.count(F.lit(1)).alias("n"), F.min("publishDate").alias("first_at"),
             F.max("publishDate").alias("last_at"))
    )
    authors = posts.filter(F.col("ownerId").isNotNull()).select(F.col("id").alias("post"), F.col("ownerId").alias("dst"))
    return (
        per_post.join(authors, "post", "inner")
        .filter(F.col("src") != F.col("dst"))
        .groupBy("src", "dst")
        .agg(F.sum("n").cast("bigint").alias("weight"), F.min("first_at").alias("first_at"),
             F.max("last_at").alias("last_at"))
    )


def mutual_pairs(edges: DataFrame) -> DataFrame:
    """Unordered user pairs with edges both ways, and the weight of each direction."""
    forward = edges.filter(F.col("src") < F.col("dst")).select(
        F.col("src").alias("user_a"), F.col("dst").alias("user_b"), F.col("weight").alias("a_to_b"))
    backward = edges.filter(F.col("src") > F.col("dst")).select(
        F.col("dst").alias("user_a"), F.col("src").alias("user_b"), F.col("weight").alias("b_to_a"))
    return forward.join(backward, ["user_a", "user_b"], "inner")


def _nodes(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("src").alias("user_id")).union(edges.select(F.col("dst").alias("user_id"))).distinct()


def _materialize(df: DataFrame, round_no: int, every: int) -> DataFrame:
    """Keep a round's state; every few rounds cut its lineage with a reliable checkpoint.

    Between checkpoints the state is cached, so each round's plan refers to
    the previous round once and stays small.
    """
    if round_no % every == 0:
        checkpoint_dir(df.sparkSession)
        return df.checkpoint(eager=True)
    return df.cache()


def author_pagerank(edges: DataFrame, damping: float = 0.85, rel_tol: float = 1e-6,
                    max_rounds: int = 500) -> DataFrame:
    """Weighted PageRank of the commenter-to-author graph (power iteration).

    A walk leaves a node along an out-edge with probability proportional to
    its weight; nodes without out-edges jump to any node uniformly.  Each
    round is one join of the transition table with the ranks and one
    aggregation by target; the mass held by nodes without out-edges and the
    largest change of the round come out of one small aggregate per round.

    Let no rank change by more than ``rel_tol`` times ``(1 - damping) / N`` in a
    round.  Every rank is the sum of that constant's inflow over walks of all
    lengths, and what is still missing is the same sum over the changes, so
    each rank is then within ``rel_tol`` relative of the fixed point.

    Edges are stored once, with numbers for nodes, and kept where their source is,
    so a round moves only ranks and sums.
    """
    spark = edges.sparkSession
    edges = scratch_table(spark, "edges", edges.select("src", "dst", "weight"))
    nodes = scratch_table(spark, "nodes", _nodes(edges).withColumn("node", F.monotonically_increasing_id()))
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "user_id string, rank double")
    numbered = edges.join(nodes.select(F.col("user_id").alias("src"), F.col("node").alias("from")), "src").join(
        nodes.select(F.col("user_id").alias("dst"), F.col("node").alias("to")), "dst").select("from", "to", "weight")
    numbered = scratch_table(spark, "numbered-edges", numbered)
    out_w = numbered.groupBy("from").agg(F.sum("weight").alias("out_w"))
    links = numbered.join(out_w, "from").select("from", "to", (F.col("weight") / F.col("out_w")).alias("p")).repartition("from").cache()
    flagged = nodes.select("node").join(out_w.select(F.col("from").alias("node"), F.lit(False).alias("sink")), "node", "left").select(
        "node", F.coalesce("sink", F.lit(True)).alias("sink"))
    ranks = _materialize(flagged.withColumn("rank", F.lit(1.0 / n)), 0, 1)
    held = ranks
    sink_mass = ranks.filter("sink").agg(F.sum("rank")).first()[0] or 0.0
    for round_no in range(1, max_rounds + 1):
        inflow = (
            links.join(ranks.select(F.col("node").alias("from"), "rank"), "from", "inner")
            .groupBy(F.col("to").alias("node"))
            .agg(F.sum(F.col("rank") * F.col("p")).alias("inflow"))
        )
        base = (1 - damping) / n + damping * sink_mass / n
        updated = (
            ranks.join(inflow, "node", "left")
            .select("node", "sink", F.col("rank").alias("old"),
                    (F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("rank"))
        )
        updated = _materialize(updated, round_no, every=5)
        change, sink_mass = updated.agg(
            F.max(F.abs(F.col("rank") - F.col("old"))),
            F.coalesce(F.sum(F.when(F.col("sink"), F.col("rank"))), F.lit(0.0)),
        ).first()
        held.unpersist()
        held, ranks = updated, updated.select("node", "sink", "rank")
        if change <= rel_tol * (1 - damping) / n:
            break
    else:
        raise RuntimeError(f"ranks did not settle within {max_rounds} rounds")
    links.unpersist()
    return nodes.join(ranks, "node").select("user_id", "rank")


def star_components(pairs: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Connected components of undirected pairs ``(u, v)``: one row (node, component) per node.

    ``component`` is the smallest node reachable.  Uses the alternating
    large-star / small-star rounds of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (SoCC 2014): every round links nodes to the smallest
    id of their neighbourhood, and the pairs converge to one star per component
    in a logarithmic number of rounds.  Each step is a grouped minimum and a
    join, never a per-component collection.  Each round's pairs are written by
    ``checkpoint()``, so a lost executor costs no earlier round.  Raises
    RuntimeError should the pairs not settle within ``max_rounds``.
    """
    checkpoint_dir(pairs.sparkSession)

    def canonical(e: DataFrame) -> DataFrame:
        return e.filter(F.col("u") != F.col("v")).select(
            F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct()

    def large_star(e: DataFrame) -> DataFrame:
        # Each node's larger neighbours move to the smallest id of its closed neighbourhood.
        sym = e.union(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
        mins = sym.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
        return canonical(sym.filter(F.col("v") > F.col("u")).join(mins, "u", "inner")
                         .select(F.col("v").alias("u"), F.col("m").alias("v")))

    def small_star(e: DataFrame) -> DataFrame:
        # Each node's smaller neighbours, and the node itself, move to the smallest of them.
        mins = e.groupBy("v").agg(F.min("u").alias("m"))
        return canonical(e.join(mins, "v", "inner").select("u", F.col("m").alias("v")).union(
            mins.select(F.col("v").alias("u"), F.col("m").alias("v"))))

    def state(e: DataFrame) -> tuple:
        return tuple(e.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    current = canonical(pairs).checkpoint()
    before = state(current)
    for _ in range(max_rounds):
        if before[0] == 0:
            break
        current = small_star(large_star(current)).checkpoint()
        after = state(current)
        if after == before:
            break
        before = after
    else:
        raise RuntimeError(f"components did not settle within {max_rounds} rounds")
    return current.select(F.col("v").alias("node"), F.col("u").alias("component")).union(
        current.select(F.col("u").alias("node"), F.col("u").alias("component")).distinct())


def interaction_components(edges: DataFrame) -> DataFrame:
    """Connected components of the undirected interaction graph, with their sizes."""
    pairs = edges.select(F.col("src").alias("u"), F.col("dst").alias("v"))
    labelled = _nodes(edges).join(star_components(pairs).withColumnRenamed("node", "user_id"), "user_id", "left").select(
        "user_id", F.coalesce("component", "user_id").alias("component"))
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labelled.join(sizes, "component", "inner").select("user_id", "component", "size")


# Reference SQL (DuckDB, over the landed tables as views of the same names)
# stating what the reports above return; the tests compare the jobs with it.

INTERACTION_EDGES_SQL = f"""
WITH {CLEAN_TABLES_SQL}
SELECT c.ownerId AS src, p.ownerId AS dst, count(*) AS weight,
       min(c.publishDate) AS first_at, max(c.publishDate) AS last_at
FROM clean_comments c JOIN clean_posts p ON c.post = p.id
WHERE c.ownerId IS NOT NULL AND p.ownerId IS NOT NULL AND c.ownerId <> p.ownerId
GROUP BY 1, 2
"""

MUTUAL_PAIRS_SQL = f"""
WITH e AS ({INTERACTION_EDGES_SQL})
SELECT f.src AS user_a, f.dst AS user_b, f.weight AS a_to_b, b.weight AS b_to_a
FROM e f JOIN e b ON f.src = b.dst AND f.dst = b.src WHERE f.src < f.dst
"""
