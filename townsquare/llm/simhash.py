"""Near-duplicate grouping by SimHash fingerprints and Burkhard-Keller trees.

Every text gets a 64-bit SimHash of its word shingles.  Two texts are linked
when their fingerprints differ in at most ``radius`` bits, and links are
followed to whole groups.

Only distinct fingerprints are compared.  They are dealt into shards so that
any two within the radius meet in at least one: with the 64 bits cut into
``radius + SHARED_BLOCKS`` blocks, such a pair agrees on ``SHARED_BLOCKS`` of
them, so there is one shard per choice of blocks and value of their bits.  Each
shard is searched through a Burkhard-Keller tree, whose children hang below
their parent by integer Hamming distance; a search follows only edges whose
distance is within the radius of the query's own distance to the parent.

A shard answers with one link per fingerprint to its local group, never with
all pairs, and the links of all shards are joined into components by Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from townsquare.llm.text_keys import spare_name
from townsquare.llm.workers import giving_back
from townsquare.operators.graph import star_components
from townsquare.session import checkpoint_dir

SHARED_BLOCKS = 3
#: Rows of whole shards that are searched together, and node visits held at once.
FOREST_ROWS = 200_000
VISITS = 4_000_000
#: Shingle hashes whose bits are counted at once.
HASHES = 65_536


def simhash(text: bytes, shingle_words: int) -> int:
    """SimHash of UTF-8 ``text``: per bit, the majority over the XXH64 hashes of its shingles.

    A-Z are lower-cased and words are separated by ASCII white space.  A text
    of fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(0, len(words) - shingle_words)
    spans = zip(starts[:last + 1].tolist(), ends[min(shingle_words, len(words)) - 1:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in spans), np.uint64, last + 1)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), HASHES):
        part = hashes[at:at + HASHES]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def with_fingerprints(documents: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """One row (id, fingerprint) per document; a NULL text counts as empty."""
    rows = documents.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.fromiter((simhash(t.as_py(), shingle_words) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], ["id", "fingerprint"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(giving_back(of_batches), f"id {kind}, fingerprint bigint")


def block_masks(radius: int) -> list[int]:
    """Bit masks of every choice of SHARED_BLOCKS blocks, as signed 64-bit numbers."""
    cuts = np.linspace(0, 64, radius + SHARED_BLOCKS + 1).astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, SHARED_BLOCKS)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def join_groups(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the groups of items ``a[i]`` and ``b[i]``; ``group`` holds each item's smallest member."""
    while True:
        ga, gb = group[a], group[b]
        apart = ga != gb
        if not apart.any():
            return
        a, b, ga, gb = a[apart], b[apart], ga[apart], gb[apart]
        np.minimum.at(group, np.maximum(ga, gb), np.minimum(ga, gb))
        while not np.array_equal(up := group[group], group):
            group[:] = up


def forest(shard: np.ndarray, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Burkhard-Keller trees of all shards (sorted, distinct bits within each), built level by level.

    Returns each item's root, and the edges as sorted keys ``parent * 65 +
    distance`` with the child of each.
    """
    first = np.flatnonzero(np.concatenate(([True], shard[1:] != shard[:-1])))
    root = np.repeat(first, np.diff(np.append(first, len(shard))))
    below = np.flatnonzero(root != np.arange(len(shard)))
    at, keys, children = root[below], [], []
    while len(below):
        key = at * 65 + np.bitwise_count(bits[below] ^ bits[at])
        edges, leader, back = np.unique(key, return_index=True, return_inverse=True)
        keys.append(edges)
        children.append(below[leader])
        at = below[leader][back]
        inner = at != below
        below, at = below[inner], at[inner]
    if not keys:
        return root, np.empty(0, np.int64), np.empty(0, np.int64)
    key, child = np.concatenate(keys), np.concatenate(children)
    order = np.argsort(key, kind="stable")
    return root, key[order], child[order]


def shard_groups(shard: np.ndarray, bits: np.ndarray, radius: int) -> np.ndarray:
    """For each item the smallest item of its group, linking within shards at ``radius`` bits or fewer."""
    group = np.arange(len(shard))
    root, keys, children = forest(shard, bits)
    if not len(keys):
        return group
    size = np.bincount(root, minlength=len(shard))[root]
    queries = np.flatnonzero(size > 1)
    batch = np.cumsum(size[queries]) // VISITS
    for query in np.split(queries, np.flatnonzero(np.diff(batch)) + 1):
        node = root[query]
        while len(query):
            apart = np.bitwise_count(bits[query] ^ bits[node]).astype(np.int64)
            near = apart <= radius
            join_groups(group, query[near], node[near])
            low = np.searchsorted(keys, node * 65 + np.maximum(apart - radius, 0), "left")
            many = np.searchsorted(keys, node * 65 + np.minimum(apart + radius, 64), "right") - low
            starts = np.cumsum(many) - many
            edge = np.arange(many.sum()) + np.repeat(low - starts, many)
            query, node = np.repeat(query, many), children[edge]
    return group


def fingerprint_links(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Links (u, v) that connect all distinct ``fingerprint`` values within ``radius`` bits of each other."""
    masks = F.array(*[F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("value"))
                      for i, m in enumerate(block_masks(radius))])
    dealt = (fingerprints.select("fingerprint").distinct()
             .select("fingerprint", F.explode(masks).alias("shard"))
             .select(F.xxhash64("shard.choice", "shard.value").alias("shard"), "fingerprint"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(shard: np.ndarray, bits: np.ndarray) -> pa.RecordBatch:
            group = shard_groups(shard, bits.view(np.uint64), radius)
            linked = np.flatnonzero(group != np.arange(len(group)))
            return pa.RecordBatch.from_arrays([pa.array(bits[group[linked]]), pa.array(bits[linked])], ["u", "v"])

        held: list[tuple[np.ndarray, np.ndarray]] = []
        rows = 0
        for batch in batches:
            held.append((batch.column(0).to_numpy(), batch.column(1).to_numpy()))
            rows += batch.num_rows
            if rows < FOREST_ROWS:
                continue
            shard, bits = (np.concatenate(x) for x in zip(*held))
            whole = np.searchsorted(shard, shard[-1])  # the last shard may go on in the next batch
            if whole:
                yield links(shard[:whole], bits[:whole])
            held, rows = [(shard[whole:], bits[whole:])], len(shard) - whole
        if held:
            yield links(*(np.concatenate(x) for x in zip(*held)))

    return (dealt.repartition("shard").sortWithinPartitions("shard")
            .mapInArrow(giving_back(search), "u bigint, v bigint").distinct())


def near_duplicate_groups(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """One row (id_col, fingerprint, component_id) per row of ``documents``.

    ``component_id`` is the smallest id reachable over links, a row's own
    included.  NULL and empty texts have fingerprint 0 and are linked like any
    other.  Rows with a NULL id take part; they never name a component unless
    it has no other id, and its component_id is then NULL.  Repeated rows are
    returned as often as they occur.  Other columns are not read.
    """
    checkpoint_dir(documents.sparkSession)
    marked = with_fingerprints(documents, id_col, text_col, shingle_words).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("id").alias("least"))
    reached = star_components(fingerprint_links(distinct, radius)).withColumnRenamed("node", "fingerprint")
    labelled = distinct.join(reached, "fingerprint", "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))
    names = labelled.groupBy("component").agg(F.min("least").alias("component_id"))
    by_fingerprint = labelled.join(names, "component").select("fingerprint", "component_id")
    return marked.join(by_fingerprint, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """``documents`` with one row of each near-duplicate group: the one with the smallest id.

    Columns are unchanged.  Rows that share an id are told apart by their
    texts, and those with a NULL id come last.
    """
    key = spare_name(documents, "group_key")
    own = F.col(id_col)
    none = F.lit("0").cast(documents.schema[id_col].dataType)
    keyed = documents.withColumn(key, F.struct(own.isNull().alias("unnamed"), F.coalesce(own, none).alias("id"), F.xxhash64(text_col).alias("text")))
    groups = near_duplicate_groups(keyed, key, text_col, shingle_words, radius)
    kept = groups.filter(F.col(key) == F.col("component_id")).select(key).distinct()
    return keyed.join(kept, key, "left_semi").dropDuplicates([key]).select(*documents.columns)
