"""Secret scanning with an incremental ledger of text blobs.

Each version of a text is addressed by its content (SHA-256), so the same text
under many ids or in many snapshots is one blob.  A ledger records which rule
versions have been applied to which blobs and what they found.  A scan reads
only blobs that some current rule version has not seen, whatever number of
documents hold them, and findings are joined back to all of those documents.

All work is done by DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from townsquare.llm.text_keys import spare_name

#: A match's place in characters and in bytes of UTF-8, ends exclusive.
SPAN = "struct<start:int,end:int,rule:string,start_byte:int,end_byte:int>"
LEDGER = f"blob_id string, rules array<string>, spans array<{SPAN}>"
#: What a document gets: also the rule's number, and the byte up to which earlier spans reach.
FOUND = "array<struct<start:int,kind:int,rule:string,end:int,start_byte:int,end_byte:int,clear_byte:int>>"
_PART = "struct<rule:string,gap:int,gap_bytes:int,size:int,size_bytes:int,kept:boolean>"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose group ``value`` has ``least`` characters or more.

    Raise ``version`` whenever the rule changes; blobs are then scanned anew for it.
    """

    kind: str
    pattern: str
    value: int = 0
    least: int = 1
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


#: Credentials assigned to a telling name, cloud access keys, and long hexadecimal strings.
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", value=2, least=12),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)


def blob_id(text: Column) -> Column:
    """Content address of a text; NULL counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def rule_parts(text: Column, rule: Rule) -> Column:
    """``text`` cut at leftmost matches of ``rule`` that don't overlap: for each the length of the gap before it and its own.

    The last part is the gap after all matches.  A text without matches has no parts.
    """
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    values = F.regexp_extract_all(text, pattern, F.lit(rule.value)) if rule.value else matches
    zipped = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), matches.alias("match"), values.alias("value"))
    parts = F.transform(zipped, lambda p: F.struct(
        F.lit(rule.name).alias("rule"), F.length(p["gap"]).alias("gap"), F.octet_length(p["gap"]).alias("gap_bytes"), F.length(p["match"]).alias("size"),
        F.octet_length(p["match"]).alias("size_bytes"), (F.length(p["value"]) >= rule.least).alias("kept")))
    return F.when(text.rlike(rule.pattern), parts).otherwise(F.array()).cast(f"array<{_PART}>")


def scan_unseen(documents: DataFrame, ledger: DataFrame | None = None, rules: Sequence[Rule] = RULES,
                text_col: str = "text") -> DataFrame:
    """New ledger rows (blob_id, rules, spans): every blob with the rule versions it had not seen, and their findings.

    ``ledger`` holds the rows of earlier scans, or None.  Appending the result
    to it makes a repeated scan of the same texts return no rows.
    """
    blobs = documents.select(blob_id(F.col(text_col)).alias("blob_id"),
                             F.coalesce(F.col(text_col), F.lit("")).alias("text")).dropDuplicates(["blob_id"])
    names = F.array(*[F.lit(r.name) for r in rules])
    if ledger is None:
        pending = blobs.withColumn("rules", names)
    else:
        seen = ledger.groupBy("blob_id").agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("seen"))
        pending = blobs.join(seen, "blob_id", "left").withColumn(
            "rules", F.when(F.col("seen").isNull(), names).otherwise(F.array_except(names, "seen"))).filter(F.size("rules") > 0)
    none = F.array().cast(f"array<{_PART}>")
    parts = F.concat(*[F.when(F.array_contains("rules", r.name), rule_parts(F.col("text"), r)).otherwise(none) for r in rules])
    rows = pending.select("blob_id", "rules", F.posexplode_outer(parts).alias("place", "part")).select("blob_id", "rules", "place", "part.*")
    # A match ends where all gaps and matches up to it end.
    so_far = Window.partitionBy("blob_id", "rule").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    ends = [F.sum(F.col(gap) + F.coalesce(size, F.lit(0))).over(so_far) for gap, size in (("gap", "size"), ("gap_bytes", "size_bytes"))]
    placed = rows.withColumn("end", ends[0]).withColumn("end_byte", ends[1])
    span = F.struct(F.col("end") - F.col("size"), "end", "rule", F.col("end_byte") - F.col("size_bytes"), "end_byte").cast(SPAN)
    return placed.groupBy("blob_id").agg(F.any_value("rules").alias("rules"), F.collect_list(F.when(F.col("kept"), span)).alias("spans"))


def scan_to_ledger(documents: DataFrame, path: str, rules: Sequence[Rule] = RULES, text_col: str = "text") -> DataFrame:
    """The ledger kept as a Parquet table at ``path``, after a scan of what it hadn't seen; the first scan creates it."""
    spark = documents.sparkSession
    spark.createDataFrame([], LEDGER).write.mode("ignore").parquet(path)
    scan_unseen(documents, spark.read.schema(LEDGER).parquet(path), rules, text_col).write.mode("append").parquet(path)
    return spark.read.schema(LEDGER).parquet(path)


def findings(documents: DataFrame, ledger: DataFrame, rules: Sequence[Rule] = RULES, text_col: str = "text") -> DataFrame:
    """``documents`` with the column ``secret_spans``: what the current rule versions found in each text.

    Spans are structs (see FOUND) by start, then by the order of ``rules``.
    Texts without secrets, empty and NULL ones among them, have an empty array.
    What the ledger holds twice counts once.  A column of that name is replaced.
    """
    current = F.array(*[F.lit(r.name) for r in rules])
    spans = (ledger.select("blob_id", F.explode("spans").alias("span")).select("blob_id", "span.*")
             .withColumn("kind", F.array_position(current, F.col("rule")) - 1).filter("kind >= 0").repartition("blob_id").distinct())
    before = Window.partitionBy("blob_id").orderBy("start", "kind").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("clear_byte", F.coalesce(F.max("end_byte").over(before), F.lit(0)))
    found = spans.groupBy("blob_id").agg(F.sort_array(F.collect_list(
        F.struct("start", "kind", "rule", "end", "start_byte", "end_byte", "clear_byte"))).cast(FOUND).alias("secret_spans"))
    key = spare_name(documents, "blob")
    # The key is a column of its own, so that a text nobody reads further isn't shuffled with it.
    keyed = documents.drop("secret_spans").withColumn(key, blob_id(F.col(text_col)))
    joined = keyed.join(found.withColumnRenamed("blob_id", key), key, "left")
    return joined.withColumn("secret_spans", F.coalesce("secret_spans", F.array().cast(FOUND))).drop(key)


def span_text(spans: Column, rules: Sequence[Rule] = RULES) -> Column:
    """Spans as text, such as ``assign:10:42,hex:20:40``."""
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(text: Column, spans: Column, mark: str = "[REDACTED]") -> Column:
    """``text`` with every span, or run of overlapping spans, replaced by ``mark``.

    ``spans`` are those of :func:`findings`.  Pieces between them are cut out by bytes, which needs no count of characters.
    """

    def piece(whole: Column, start: Column, end: Column) -> Column:
        return F.substring(whole, start + 1, end - start).cast("string")

    def joined(whole: Column) -> Column:
        kept = F.transform(spans, lambda s: F.when(s["start_byte"] >= s["clear_byte"], F.concat(
            piece(whole, s["clear_byte"], s["start_byte"]), F.lit(mark))).otherwise(F.lit("")))
        rest = piece(whole, F.array_max(F.transform(spans, lambda s: s["end_byte"])), F.octet_length(whole))
        return F.concat(F.array_join(kept, ""), rest)

    # As an array's element the text's bytes are taken once, not for each span.
    return F.when(F.size(spans) == 0, text).otherwise(F.transform(F.array(text.cast("binary")), joined)[0])


def without_secrets(documents: DataFrame, ledger: DataFrame, rules: Sequence[Rule] = RULES, text_col: str = "text", length_col: str = "n_chars") -> DataFrame:
    """``documents`` with the secrets that ``ledger`` knows of cut out of ``text_col``; ``length_col``, if there, follows.

    Other columns, whatever their names, and texts without secrets stay as they are.
    """
    found = findings(documents.select(F.struct("*").alias("row"), F.col(text_col).alias("text")), ledger, rules)
    clean = {text_col: redact(F.col("text"), F.col("secret_spans"))}
    if length_col in documents.columns:
        kind = documents.schema[length_col].dataType
        clean[length_col] = F.when(F.size("secret_spans") > 0, F.length(clean[text_col]).cast(kind)).otherwise(F.col("row")[length_col])
    return found.select(*[clean.get(c, F.col("row")[c]).alias(c) for c in documents.columns])
