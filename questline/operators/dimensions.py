"""Small dimension tables (zone and spell catalogs) and how they are joined.

The joins name no strategy: Spark broadcasts a catalog while its size in bytes
is below ``spark.sql.autoBroadcastJoinThreshold`` and shuffles a larger one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dungeon_names(zone_catalog: DataFrame) -> DataFrame:
    """Distinct names of catalog zones of type ``dungeon`` (column ``dungeon_name``)."""
    return (
        zone_catalog.filter(F.col("zone_type") == "dungeon")
        .select(F.col("zone_name").alias("dungeon_name"))
        .distinct()
    )


def tracked_spells(spell_catalog: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """Catalog rows (``spell_id``, ``spell_name``) whose name is one of ``names``."""
    return spell_catalog.filter(F.col("spell_name").isin(list(names))).select("spell_id", "spell_name")


def zone_levels(zone_catalog: DataFrame) -> DataFrame:
    """The level ranges (``levels``: ``low``, ``high``) of every zone name (column ``known_zone``)."""
    span = F.struct(F.col("min_level").alias("low"), F.col("max_level").alias("high"))
    return zone_catalog.groupBy(F.col("zone_name").alias("known_zone")).agg(F.collect_set(span).alias("levels"))


def not_in(df: DataFrame, column: str, names: DataFrame, name_column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` is NOT IN ``names[name_column]``, with SQL semantics.

    A null on either side makes the comparison unknown, so a null name in the
    set removes every row and a null in ``column`` qualifies only for an empty
    set.  Both are told from a table of two rows at most, so the names
    themselves are joined by key, whatever their number.
    """
    others = df.join(names.select(F.col(name_column).alias(column)), column, "left_anti").select(*df.columns)
    kinds = names.select(F.col(name_column).isNull().alias("_null_name")).distinct()
    return others.join(kinds, F.col("_null_name") | F.col(column).isNull(), "left_anti")
