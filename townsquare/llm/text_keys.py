"""Keys that tell whole texts apart, and names that no column has yet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_key(text: Column) -> list[Column]:
    """Two 64-bit hashes of ``text``, as columns ``key_a`` and ``key_b``; NULL counts as empty.

    Equal texts have equal keys, so work on a text is done once for all its copies.
    """
    whole = F.coalesce(text, F.lit(""))
    return [F.xxhash64(whole).alias("key_a"), F.xxhash64(F.lit("b"), whole).alias("key_b")]


def spare_name(documents: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``documents`` has it."""
    taken = {c.lower() for c in documents.columns}
    while name.lower() in taken:
        name += "_"
    return name
