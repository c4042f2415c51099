"""Text renderings used by the reports and the staging tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def duration_text(seconds: Column | str) -> Column:
    """Whole seconds as ``<h>h <m>m``: truncated, unpadded, hours may exceed 24.

    9314 gives ``2h 35m``.  A null gives ``h m``, because the parts are joined
    with a null-skipping concatenation.
    """
    s = F.col(seconds) if isinstance(seconds, str) else seconds
    hours = F.floor(s / F.lit(3600)).cast("string")
    minutes = F.floor(F.pmod(s, F.lit(3600)) / F.lit(60)).cast("string")
    return F.concat_ws("", hours, F.lit("h "), minutes, F.lit("m"))


def json_string(value: Column) -> Column:
    """A string as a quoted, JSON-escaped literal (``a"b`` -> ``"a\\"b"``)."""
    arr = F.to_json(F.array(value))
    return arr.substr(F.lit(2), F.length(arr) - 2)


def map_to_text(m: Column | str) -> Column:
    """A map as staging text: ``"a": 1, "b": 2`` with keys sorted, no braces.

    Keys are JSON-escaped, so :func:`text_to_map` reads the text back into the
    same map whatever the keys hold.  A null or empty map gives ``''``.
    """
    m = F.col(m) if isinstance(m, str) else m
    entries = F.array_sort(F.map_entries(m))
    parts = F.transform(
        entries,
        lambda e: F.concat(json_string(e["key"]), F.lit(": "), F.coalesce(e["value"].cast("string"), F.lit("null"))),
    )
    return F.coalesce(F.array_join(parts, ", "), F.lit(""))


def text_to_map(text: Column | str, value_type: T.DataType = T.LongType()) -> Column:
    """The inverse of :func:`map_to_text`; ``''`` gives an empty map."""
    t = F.col(text) if isinstance(text, str) else text
    return F.from_json(F.concat(F.lit("{"), t, F.lit("}")), T.MapType(T.StringType(), value_type))


def map_entries_sorted(m: Column | str) -> Column:
    """A map as a sorted array of entries, so maps can be compared or grouped."""
    m = F.col(m) if isinstance(m, str) else m
    return F.array_sort(F.map_entries(m))


def same_entries(a: Column, b: Column) -> Column:
    """True when two maps hold exactly the same entries; a null map counts as empty."""
    size_a = F.when(a.isNull(), F.lit(0)).otherwise(F.size(a))
    size_b = F.when(b.isNull(), F.lit(0)).otherwise(F.size(b))
    both_empty = (size_a == 0) & (size_b == 0)
    return both_empty | F.coalesce(
        (size_a == size_b) & (map_entries_sorted(a) == map_entries_sorted(b)), F.lit(False)
    )
