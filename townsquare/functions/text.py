"""Column transforms on text: tag encoding, tag tokens and city folding."""

from __future__ import annotations


import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def json_text(col: Column | str) -> Column:
    """JSON text of a value; a NULL value gives the text ``null``.

    Spark's ``to_json`` writes compact JSON and keeps non-ASCII characters as
    they are.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.to_json(c), F.lit("null"))


def strip_json_chars(col: Column) -> Column:
    """Remove every double quote, ``[`` and ``]``, also inside values."""
    return F.translate(col, '"[]', "")


def comma_slots(s: Column) -> Column:
    """First, second and last comma token of ``s``, each trimmed of spaces.

    When commas run out a slot falls back as ``substring_index`` does: the
    second slot is the text after the only comma, or all of ``s``.
    """
    first = F.substring_index(s, ",", 1)
    second = F.substring_index(F.substring_index(s, ",", 2), ",", -1)
    last = F.substring_index(s, ",", -1)
    return F.array(F.trim(first), F.trim(second), F.trim(last))


def normalize_tag(col: Column) -> Column:
    """A tag as counted: outer spaces removed, lower case."""
    return F.lower(F.trim(col))


def _fold_udf():
    # The batch function is built inside this factory so that it is shipped
    # to the Python workers by value: executors need not have this package
    # installed for the folding to run.
    def fold(values: pd.Series) -> pd.Series:
        import unicodedata as ud

        def one(value):
            if value is None:
                return None
            decomposed = ud.normalize("NFD", value)
            return "".join(ch for ch in decomposed if ud.category(ch) != "Mn").lower()

        return values.map(one)

    return pandas_udf(fold, StringType())


fold_accents = _fold_udf()
fold_accents.__doc__ = """Case- and accent-insensitive key of a name (spaces still count).

Spark has no built-in Unicode normalization, so this runs as an Arrow-batched
pandas UDF.  Callers apply it to already-aggregated distinct names, never to
every row.
"""
