"""How far the sources of each language differ in the words they use, from bitmaps of word counts.

Every source of a language gives every common word a smoothed share, and two
sources differ by the sum of the differences of these shares.  The sum isn't
taken word by word.  A source's words that occur equally often have equal
shares, so it keeps one bitmap of words per count.  The bits that a bitmap of
one source has in common with one of another are the words of that pair of
counts; their number times the shares' difference is their part of the sum.
Words that a source lacks are the complement of its bitmaps.

Bitmaps cover blocks of the vocabulary, and blocks are compared apart.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from townsquare.session import scratch_table

#: Words of one block, and sources of one tile; a task compares the sources of two tiles over one block.
BLOCK_WORDS, TILE = 2_048, 64
#: Words counted in a task before they are passed on.
HELD_WORDS = 500_000
#: Shares are in parts of this many, and every count is raised by SMOOTHING.
PARTS, SMOOTHING = 1_000_000_000, 5

#: Latin capitals as small letters, other ASCII characters than letters as spaces.
_LETTERS = bytes(c if c > 127 else ord(chr(c).lower()) if chr(c).isalpha() else 32 for c in range(256))


def word_counts(documents: DataFrame) -> DataFrame:
    """Columns lang, source, word, n (occurrences) and docs (documents with it) of texts (lang, source, text), added up in each task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        occurrences: dict[tuple, Counter] = defaultdict(Counter)
        holders: dict[tuple, Counter] = defaultdict(Counter)

        def counted() -> Iterator[pa.RecordBatch]:
            for (lang, source), words in occurrences.items():
                docs = map(holders[lang, source].__getitem__, words)
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(lang, len(words)), pa.repeat(source, len(words)), pa.array(list(words), pa.binary()),
                     pa.array(np.fromiter(words.values(), np.int64, len(words))), pa.array(np.fromiter(docs, np.int64, len(words)))],
                    ["lang", "source", "word", "n", "docs"])
            occurrences.clear()
            holders.clear()

        for batch in batches:
            for lang, source, text in zip(*(batch[c].to_pylist() for c in ("lang", "source", "text"))):
                words = text.translate(_LETTERS).split()
                occurrences[lang, source].update(words)
                holders[lang, source].update(set(words))
            if sum(map(len, occurrences.values())) > HELD_WORDS:
                yield from counted()
        yield from counted()

    texts = documents.select("lang", "source", F.col("text").cast("binary").alias("text"))
    counted = texts.mapInArrow(count, "lang string, source string, word binary, n long, docs long")
    return counted.groupBy("lang", "source", "word").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(n: Column, total: Column, words: Column) -> Column:
    """The smoothed share of a word that occurs ``n`` times among ``total`` of ``words`` different ones, in whole parts."""
    wide = (n + SMOOTHING).cast("decimal(20,0)") * F.lit(PARTS).cast("decimal(10,0)")
    return 1 + F.call_function("div", wide, F.nullif(total + SMOOTHING * words, F.lit(0)).cast("decimal(20,0)"))


def difference(a: tuple[np.ndarray, np.ndarray, int], b: tuple[np.ndarray, np.ndarray, int], words: int) -> int:
    """Sum over a block's ``words`` of the differences of two sources' shares.

    A source is its shares by count, the bitmap of words for each, and the share of words that it lacks.
    """
    (a_shares, a_bits, a_rest), (b_shares, b_bits, b_rest) = a, b
    b_alone, total = np.bitwise_count(b_bits).sum(1, dtype=np.int64), 0
    both = 0
    step = max(1, (1 << 20) // max(1, b_bits.size))
    for at in range(0, len(a_bits), step):
        own, shares = a_bits[at:at + step], a_shares[at:at + step]
        joint = np.bitwise_count(own[:, None] & b_bits).sum(2, dtype=np.int64)
        a_alone = np.bitwise_count(own).sum(1, dtype=np.int64) - joint.sum(1)
        b_alone = b_alone - joint.sum(0)
        total += int((joint * np.abs(shares[:, None] - b_shares)).sum() + (a_alone * np.abs(shares - b_rest)).sum())
        both += int(joint.sum() + a_alone.sum())
    total += int((b_alone * np.abs(b_shares - a_rest)).sum())
    return total + (words - both - int(b_alone.sum())) * abs(a_rest - b_rest)


def _compare_tiles(cell: pa.Table) -> pa.Table:
    """Differences of all pairs of sources of a cell: a block's bitmaps of two tiles, or of one with itself."""
    cell = cell.sort_by("number")
    numbers, n, shares = (cell[c].to_numpy() for c in ("number", "n", "share"))
    starts = np.flatnonzero(np.append(True, numbers[1:] != numbers[:-1]))
    sources = []
    for start, end in zip(starts, [*starts[1:], len(numbers)]):
        there = np.flatnonzero(n[start:end]) + start
        bits = np.frombuffer(b"".join(cell["bits"].take(there).to_pylist()), np.uint64).reshape(-1, BLOCK_WORDS // 64)
        sources.append((shares[there], bits, int(shares[start:end][n[start:end] == 0][0])))
    first, tile = cell["tile_a"][0].as_py(), numbers[starts] // TILE
    same = first == cell["tile_b"][0].as_py()
    pairs = [(i, j) for i in np.flatnonzero(tile == first) for j in range(i + 1 if same else 0, len(sources)) if same or tile[j] != first]
    words = cell["words"][0].as_py()
    return pa.table({"lang": pa.array([cell["lang"][0].as_py()] * len(pairs), pa.string()),
                     "a": pa.array([numbers[starts[i]] for i, _ in pairs], pa.int64()), "b": pa.array([numbers[starts[j]] for _, j in pairs], pa.int64()),
                     "value": pa.array([difference(sources[i], sources[j], words) for i, j in pairs], pa.int64())})


def audit_sources(documents: DataFrame, least_documents: int = 30, top_terms: int = 50) -> DataFrame:
    """Each source's distance from the other sources of its language, and the words it uses more than its language does.

    Columns: lang, source, part, item, value, rank.  In part ``pair`` item is
    each other source of the language and value the sum over the language's
    common words of the two shares' differences.  In part ``term`` items are the
    ``top_terms`` words whose share in the source is furthest above that in the
    whole language.  Values are exact whole numbers, in parts of PARTS; ranks go
    by value from the highest, then by item.

    Words are runs of letters and other characters beyond ASCII, common ones in
    ``least_documents`` documents of their language or more.  NULL lang, source and
    text count as empty.  Repeated rows are documents like any other.  A source
    without words still has its pairs; a language without common words has pairs
    of value 0.  An empty table gives no rows.
    """
    spark = documents.sparkSession
    texts = documents.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = scratch_table(spark, "word-counts", word_counts(texts))

    common = counts.groupBy("lang", "word").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")).filter(F.col("docs") >= least_documents).drop("docs")
    by_lang = common.groupBy("lang").agg(F.count(F.lit(1)).alias("lang_words"), F.sum("lang_n").alias("lang_total"))
    blocks = F.ceil(F.col("lang_words") / BLOCK_WORDS)
    place = F.row_number().over(Window.partitionBy("lang", "block").orderBy("word")) - 1
    # A block dealt by hash may hold more words than a bitmap has bits; the rest is the next bitmap's.
    common = common.join(by_lang, "lang").withColumn("block", F.pmod(F.xxhash64("word"), blocks)).repartition("lang", "block").withColumn("place", place).select(
        "*", (F.col("place") % BLOCK_WORDS).cast("long").alias("bit"), F.floor(F.col("place") / BLOCK_WORDS).alias("layer"))
    placed = scratch_table(spark, "placed-words", counts.drop("docs").join(common, ["lang", "word"]))

    totals = placed.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    sources = texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(by_lang, "lang", "left").select(
        "lang", "source", number.cast("long").alias("number"), F.coalesce("total", F.lit(0)).alias("total"), F.coalesce("lang_words", F.lit(0)).alias("lang_words"))
    sources = scratch_table(spark, "sources", sources)

    # Words of each block; a language without common words has one empty block.
    sizes = placed.groupBy("lang", "block", "layer").agg(F.count_distinct("word").alias("words"))
    every = sources.groupBy("lang").agg(F.count(F.lit(1)).alias("sources")).join(sizes, "lang", "left").fillna(0, ["block", "layer", "words"])
    lacking = sources.join(every, "lang").select(
        "lang", "block", "layer", "number", F.lit(0).cast("long").alias("n"), F.coalesce(share(F.lit(0), F.col("total"), F.col("lang_words")), F.lit(0)).alias("share"),
        F.lit(None).cast("binary").alias("bits"))
    used = placed.join(sources.drop("lang_words"), ["lang", "source"]).withColumn("share", share(F.col("n"), F.col("total"), F.col("lang_words")))
    bits = F.substring(F.bitmap_construct_agg("bit"), 1, BLOCK_WORDS // 8)
    bitmaps = used.repartition("lang", "block").groupBy("lang", "block", "layer", "number", "n", "share").agg(bits.alias("bits"))
    tile = F.floor(F.col("number") / TILE)
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("sources") - 1) / TILE)))
    cells = bitmaps.unionByName(lacking).join(every, ["lang", "block", "layer"]).withColumn("other", others).select(
        "*", F.least(tile, "other").alias("tile_a"), F.greatest(tile, "other").alias("tile_b"))
    differences = cells.groupBy("lang", "block", "layer", "tile_a", "tile_b").applyInArrow(_compare_tiles, "lang string, a long, b long, value long")
    differences = differences.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    both = differences.union(differences.select("lang", "b", "a", "value"))
    names = sources.select("lang", "source", "number")
    pairs = both.join(names.withColumnRenamed("number", "a"), ["lang", "a"]).join(
        names.select("lang", F.col("number").alias("b"), F.col("source").alias("item")), ["lang", "b"]).select(
        "lang", "source", F.lit("pair").alias("part"), "item", "value")

    excess = F.col("share") - share(F.col("lang_n"), F.col("lang_total"), F.col("lang_words"))
    terms = used.select("lang", "source", F.lit("term").alias("part"), F.col("word").cast("string").alias("item"), excess.alias("value")).filter("value > 0")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(terms.withColumn("rank", rank).filter(F.col("rank") <= top_terms))
