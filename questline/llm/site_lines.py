"""Remove boilerplate lines that spread over many sites.

The number of sites that show a line comes from HyperLogLog sketches, one per
line, which tasks build on their own rows and Spark merges.  Lines whose
estimate lies near the threshold get an exact distinct count.

A text that itself went round the sites consists of such lines too, and its copies
are left for document-level de-duplication.  What tells the two apart is where else
a line stands: boilerplate also surrounds pages that are mostly their own text.  So
documents of which at most half (by characters) is widespread lines lose them all, and
so do short pages whose own lines stand together between a short header and footer.
The others lose those that enough sites show on such pages, however little remains.
Every other line stays, in its order.

Lines compare without the white space around them; blank lines are never
boilerplate.  A missing site counts as one site.  Null texts stay null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from questline.plans.storage import checkpointed

#: Log2 of the sketch size; its standard error is about 1.04 / sqrt(2 ** 12), 1.6 percent.
SKETCH_SIZE = 12
#: Estimates this close to the threshold are counted exactly: six standard errors.
NEAR = 0.1
#: A header or footer of a short page has fewer words than this; longer ones may be copied text.
FRAME_WORDS = 30
#: Tasks over which the rows of each line are spread when lines are looked up.
SPREAD = 16


def text_lines(documents: DataFrame, site: str) -> DataFrame:
    """One row per line that isn't blank.

    ``position`` counts all lines, ``ordinal`` those that aren't blank, of which the text
    has ``lines``; ``line`` is a hash and ``share`` the line's part of the text.
    """
    plain = lambda line: F.trim(F.regexp_replace(line, "[\t\r\x0b\x0c]", " "))
    every = F.transform(F.split("text", "\n"), lambda line, i: F.struct(i.alias("position"), plain(line).alias("text")))
    filled = documents.select(
        "doc_id",
        F.concat(F.lit("site "), F.coalesce(F.col(site), F.lit(""))).alias("site"),
        F.length("text").alias("size"),
        F.filter(every, lambda line: line["text"] != "").alias("filled"),
    )
    lines = filled.select("doc_id", "site", "size", F.size("filled").alias("lines"), F.posexplode("filled").alias("ordinal", "found"))
    return lines.select(
        "doc_id",
        "site",
        "lines",
        "ordinal",
        "found.position",
        F.xxhash64("found.text").alias("line"),
        F.size(F.split("found.text", " +")).alias("words"),
        (F.length("found.text") / F.col("size")).alias("share"),
    )


def rows_of(lines: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``lines`` whose ``line`` is in ``chosen``; a very frequent line is spread over tasks."""
    parts = chosen.select("line", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part"))
    part = F.pmod(F.hash("doc_id", "position"), F.lit(SPREAD))
    return lines.withColumn("part", part).join(parts, ["line", "part"], "left_semi").drop("part")


def widespread_lines(lines: DataFrame, least_sites: int) -> DataFrame:
    """The ``line`` hashes that at least ``least_sites`` sites show."""
    estimates = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_SIZE))).alias("sites")
    )
    # Saved first, as it is read twice.
    estimates = checkpointed(estimates.where(F.col("sites") >= least_sites * (1 - NEAR)))
    near = F.col("sites") <= least_sites * (1 + NEAR)
    counted = (
        rows_of(lines, estimates.where(near))
        .groupBy("line")
        .agg(F.countDistinct("site").alias("sites"))
        .where(F.col("sites") >= least_sites)
    )
    return estimates.where(~near).select("line").unionByName(counted.select("line"))


def _framed(lines: Column, count: Column) -> Column:
    """Whether a page's own lines stand together between a short header and a short footer.

    ``lines`` are the page's widespread lines in order, ``count`` is how many lines it has.
    """
    own = count - F.size(lines)
    header = F.filter(lines, lambda line, i: line["ordinal"] == i)
    footer = F.filter(lines, lambda line, i: line["ordinal"] == i + own)
    short = [
        (F.size(part) > 0) & (F.aggregate(part, F.lit(0), lambda n, line: n + line["words"]) < FRAME_WORDS)
        for part in (header, footer)
    ]
    return (own > 0) & (F.size(header) + F.size(footer) == F.size(lines)) & short[0] & short[1]


def boilerplate_rows(found: DataFrame, least_sites: int, most_share: float) -> DataFrame:
    """The rows of widespread lines, ``found``, that are boilerplate and not part of a copied text."""
    line = F.struct("ordinal", "position", "line", "words")
    pages = found.groupBy("doc_id", "site").agg(
        F.array_sort(F.collect_list(line)).alias("found"), F.sum("share").alias("share"), F.max("lines").alias("lines")
    )
    own = (F.col("share") <= most_share) | _framed(F.col("found"), F.col("lines"))
    pages = checkpointed(pages.select("doc_id", "site", "found", own.alias("own")))
    rows = pages.select("doc_id", "site", "own", F.inline("found")).drop("ordinal", "words")
    sites = rows.groupBy("line", "site").agg(F.max(F.col("own").cast("int")).alias("own"))
    # Few sites may have longer pages: half of those with the line are enough.
    known = sites.groupBy("line").agg(F.sum("own").alias("own"), F.count("*").alias("sites"))
    known = checkpointed(known.where(F.col("own") >= F.least(F.lit(least_sites), F.col("sites") / 2)).select("line"))
    return rows.where("own").drop("own").unionByName(rows_of(rows.where("NOT own").drop("own"), known))


def remove_site_lines(
    documents: DataFrame, site: str = "source", least_sites: int = 10, most_share: float = 0.5
) -> DataFrame:
    """``documents`` with boilerplate lines taken out of ``text``, and ``removed_lines``, their number."""
    lines = text_lines(documents, site)
    widespread = checkpointed(widespread_lines(lines, least_sites))
    found = (
        boilerplate_rows(rows_of(lines, widespread), least_sites, most_share)
        .groupBy(F.col("doc_id").alias("_lines_of"))
        .agg(F.collect_set("position").alias("_positions"))
    )
    joined = documents.join(found, F.col("doc_id") == F.col("_lines_of"), "left")
    text, positions = F.col("text"), F.col("_positions")
    kept = F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains(positions, i))
    cleaned = F.array_join(kept, "\n")
    remove = positions.isNotNull()
    return joined.select(
        *[
            F.when(remove, cleaned).otherwise(text).alias("text") if name == "text" else F.col(name)
            for name in documents.columns
            if name != "removed_lines"
        ],
        F.when(remove, F.size(positions)).otherwise(0).cast("long").alias("removed_lines"),
    )


def documents_without_site_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that ten or more sources share."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "source", "text")
    return remove_site_lines(documents)
