"""Benchmark decontamination as a prefix-filtered set join.

Benchmark items are cut into windows of WINDOW consecutive words, and a
document is contaminated where a whole window occurs in it.  A window is a set
of shingles of SHINGLE words, all of which a document must hold to contain it,
so its rarest shingle alone has to be looked for: shingles are ordered by how
many texts hold them, windows and documents are joined on that one, candidates
whose window would stick out of the document are dropped, and the rest are
verified shingle by shingle at their exact positions.

All work is done by DataFrame functions.  Documents are tokenised once for
every BROADCAST_SHINGLES shingles of the benchmark; only shingles that the
benchmark has leave that pass.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from townsquare.llm.text_keys import spare_name, text_key
from townsquare.session import checkpoint_dir

WINDOW = 10
SHINGLE = 5
#: Benchmark shingles sent to every executor at once (about 40 MB); more are looked for in further passes.
BROADCAST_SHINGLES = 1_000_000

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _split(text: Column) -> Column:
    """Lower-cased words of ``text``; the first and last may be empty, where it starts or ends between words."""
    return F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower()), _BETWEEN_WORDS)


def _shingles(words: Column, length: int) -> Column:
    """The hash of ``length`` and as many words from each word on; near the end, of the fewer that are left."""
    return F.transform(words, lambda word, i: F.xxhash64(F.lit(length), word, *[F.get(words, i + k) for k in range(1, length)]))


def _benchmark_windows(benchmark: DataFrame, item_col: str, text_col: str) -> DataFrame:
    """Distinct windows (window, words, length, shingle_words) with the ids of their items."""
    items = benchmark.select(F.col(item_col).cast("string").alias("item"),
                             F.filter(_split(F.col(text_col)), lambda w: w != "").alias("all")).filter(F.size("all") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("all") - WINDOW + 1))
    cut = items.select("item", "all", F.explode(starts).alias("start")).select(
        "item", F.slice("all", F.col("start"), F.lit(WINDOW)).alias("words"))
    return cut.groupBy("words").agg(F.collect_set("item").alias("items")).select(
        F.concat_ws(" ", "words").alias("window"), "words", F.size("words").alias("length"),
        F.least(F.size("words"), F.lit(SHINGLE)).alias("shingle_words"), "items")


def contaminated_words(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """How much of each document repeats benchmark items, one row per row of ``documents``.

    Columns: ``id_col``, the text's ``key_a`` and ``key_b``, n_words, n_hit
    (words inside an occurrence of a window), items (sorted ids of the items
    whose windows occur).  An item of fewer words than a window is one window;
    items and documents without words, NULL texts among them, match nothing.
    Items that repeat an id count once, and items with a NULL id mark words
    but are not listed.  Other columns are not read.
    """
    checkpoint_dir(documents.sparkSession)
    windows = _benchmark_windows(benchmark, item_col, item_text_col).checkpoint()
    lengths = sorted(r[0] for r in windows.select("shingle_words").distinct().collect()) or [SHINGLE]
    parts = reduce(DataFrame.union, [
        windows.filter(F.col("shingle_words") == length).select(
            "window", "length", "shingle_words",
            F.posexplode(F.slice(_shingles(F.col("words"), length), F.lit(1), F.col("length") - length + 1)).alias("offset", "shingle"))
        for length in lengths])

    tokenised = documents.select(F.col(id_col).alias("id"), *text_key(F.col(text_col)), _split(F.col(text_col)).alias("words"))
    n_words = F.size("words") - F.when(F.get("words", F.lit(0)) == "", 1).otherwise(0) - F.when(
        (F.size("words") > 1) & (F.element_at("words", -1) == ""), 1).otherwise(0)
    every_length = F.concat(*[_shingles(F.col("words"), length) for length in lengths])
    placed = tokenised.select("id", "key_a", "key_b", n_words.cast("long").alias("n_words"), F.size("words").alias("size"),
                              F.posexplode(every_length).alias("place", "shingle"))
    wanted = parts.select("shingle_words", "shingle").distinct()
    blocks = max(1, -(-wanted.count() // BROADCAST_SHINGLES))
    found = []
    for block in range(blocks):
        some = wanted.filter(F.pmod("shingle", F.lit(blocks)) == block)
        # Each document's first place stays in the first pass, to carry its row.
        row = (F.col("place") == 0) if block == 0 else F.lit(False)
        found.append(placed.join(F.broadcast(some), "shingle", "left").withColumn("row", row)
                     .filter(F.col("row") | F.col("shingle_words").isNotNull())
                     .withColumn("at", F.col("place") % F.col("size")).drop("place"))
    found = reduce(DataFrame.unionByName, found).checkpoint()
    rows = found.filter("row").select("id", "key_a", "key_b", "n_words")

    text = ["key_a", "key_b"]
    token = ["shingle_words", "shingle"]
    held = found.filter(F.col("shingle_words").isNotNull()).select(*text, *token, "at", "size").distinct()
    rarity = held.groupBy(*token).agg(F.count(F.lit(1)).alias("n"))
    rarest = parts.join(rarity, token, "left").groupBy("window", "length", "shingle_words").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "offset")).alias("rarest"),
        F.count(F.lit(1)).alias("n_shingles")).filter(F.col("rarest.n") > 0).select(
        "window", "length", "n_shingles", "shingle_words", "rarest.shingle", "rarest.offset")
    candidates = held.join(rarest, token).withColumn("start", F.col("at") - F.col("offset")).filter(
        (F.col("start") >= 0) & (F.col("start") + F.col("length") <= F.col("size"))).select(
        *text, "window", "length", "n_shingles", "start")
    occurrences = (
        candidates.join(parts.select("window", "offset", *token), "window")
        .withColumn("at", F.col("start") + F.col("offset"))
        .join(held.select(*text, *token, "at"), [*text, *token, "at"])
        .groupBy(*text, "window", "length", "n_shingles", "start").agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") == F.col("n_shingles")).select(*text, "window", "length", "start").checkpoint())
    words = (occurrences.select(*text, "start", "length").distinct()
             .select(*text, F.explode(F.expr("sequence(start, start + length - 1)")).alias("at"))
             .distinct().groupBy(*text).agg(F.count(F.lit(1)).alias("n_hit")))
    items = (occurrences.select(*text, "window").distinct().join(windows.select("window", "items"), "window")
             .select(*text, F.explode_outer("items").alias("item")).groupBy(*text)
             .agg(F.sort_array(F.collect_set("item")).alias("items")))
    return rows.join(words.join(items, text), text, "left").select(
        F.col("id").alias(id_col), *text, "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """``documents`` without the rows whose text holds a benchmark window; columns are unchanged."""
    spoiled = contaminated_words(documents.select(F.lit(None).cast("long").alias("row"), F.col(text_col).alias("text")),
                                 benchmark, "row").filter(F.col("n_hit") > 0)
    key = spare_name(documents, "text_key")
    keyed = documents.withColumn(key, F.struct(*text_key(F.col(text_col))))
    return keyed.join(spoiled.select(F.struct("key_a", "key_b").alias(key)).distinct(), key, "left_anti").select(*documents.columns)
