"""Gap-free ordinals (1..n) and running sums within a group, computed without one task per group.

``row_number().over(Window.partitionBy(g).orderBy(o))`` sends every row of a
group to one task, so a character holding a third of all rows would be
numbered by a single core.  Here rows are first split into buckets that are
monotone in the order (for example the calendar day of the timestamp).  A
small table of per-bucket counts gives each bucket its offset by a running
sum, and rows are numbered inside their bucket.  The result equals the
plain window numbering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ordinal_within(
    df: DataFrame,
    group_col: str,
    order_cols: list[Column],
    bucket: Column,
    name: str,
) -> DataFrame:
    """Add ``name``: the 1-based position of each row within ``group_col`` by ``order_cols``.

    ``bucket`` must never decrease along ``order_cols`` inside a group (a null
    bucket must hold the rows that sort first, as nulls do by default).
    """
    b = df.withColumn("_bucket", bucket)
    counts = b.groupBy(group_col, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(group_col).orderBy(F.col("_bucket").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.select(
        F.col(group_col).alias("_g"),
        F.col("_bucket").alias("_b"),
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"),
    )
    joined = b.join(
        offsets,
        F.col(group_col).eqNullSafe(F.col("_g")) & F.col("_bucket").eqNullSafe(F.col("_b")),
        "inner",
    ).drop("_g", "_b")
    inside = Window.partitionBy(group_col, "_bucket").orderBy(*order_cols)
    return joined.withColumn(name, (F.row_number().over(inside) + F.col("_offset")).cast("long")).drop(
        "_bucket", "_offset"
    )


def running_sums(
    df: DataFrame, group_col: str, order_cols: list[Column], bucket: Column, sums: dict[str, str]
) -> DataFrame:
    """Add running sums within ``group_col`` by ``order_cols``, each row included.

    ``sums`` maps the new columns to the columns they sum; nulls are skipped,
    and a sum of nothing but nulls is null.  ``bucket`` is as in
    :func:`ordinal_within`.
    """
    b = df.withColumn("_bucket", bucket)
    totals = b.groupBy(group_col, "_bucket").agg(*[F.sum(c).alias(f"_in_{name}") for name, c in sums.items()])
    earlier = Window.partitionBy(group_col).orderBy(F.col("_bucket").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.select(
        F.col(group_col).alias("_g"),
        F.col("_bucket").alias("_b"),
        *[F.sum(f"_in_{name}").over(earlier).alias(f"_before_{name}") for name in sums],
    )
    joined = b.join(
        offsets, F.col(group_col).eqNullSafe(F.col("_g")) & F.col("_bucket").eqNullSafe(F.col("_b")), "inner"
    )
    inside = Window.partitionBy(group_col, "_bucket").orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    here = {name: F.sum(c).over(inside) for name, c in sums.items()}
    return joined.select(
        *df.columns,
        *[
            F.coalesce(F.col(f"_before_{name}") + value, F.col(f"_before_{name}"), value).alias(name)
            for name, value in here.items()
        ],
    )
