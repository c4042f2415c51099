"""Find secrets in texts: known forms, and strings that look random.

Known forms are assignments to a password-like name, access-key ids and long hex
runs.  Beyond these, every long run of key-like characters is tested for
randomness over the alphabet of its encoding:

* chi-squared: are all characters of the alphabet equally frequent?
* runs: does it switch between the two halves of the alphabet as often as chance?
* serial correlation: does a character tell anything about the next?

Random keys pass all three; identifiers, paths and words fail one.  Short strings
pass more easily, so the smallest p-value to accept is set for each encoding and
length class from the whole corpus: p-values of random strings are spread evenly,
so those above one half tell how many random strings there are, and what exceeds
that number above a threshold are false discoveries, kept below a fixed share.
Classes with too few strings for such an estimate accept from a fixed small p-value,
so a lone key is found as well.

Everything is built from DataFrame functions.  Two passes over the texts and a
small table of counts do it; nothing else is shuffled.  Positions count code
points, the end excluded.  Null text counts as empty and has no spans.
"""

from __future__ import annotations

from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Pattern, the group whose length counts, and that group's least length, by kind.
KINDS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
RANDOM = "random"
MASKED = "_masked_spans_of_text"
#: A whole run of 20 or more key characters with at least one digit and one letter.
KEY_RUN = (
    r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])[A-Za-z0-9+/_-]{20,}+"
)
#: Encodings by the characters a string uses, the narrowest first.
ALPHABETS = (
    (r"^[0-9a-f]+$", "0123456789abcdef"),
    (r"^[0-9A-F]+$", "0123456789ABCDEF"),
    (r"^[A-Z2-7]+$", "234567ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    (r"^[0-9a-z]+$", "0123456789abcdefghijklmnopqrstuvwxyz"),
    (r"^[0-9A-Za-z]+$", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"),
    (r"", "+-/0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ_abcdefghijklmnopqrstuvwxyz"),
)
#: p-values are counted in steps of a quarter of a power of two, down to 2 ** -20.
STEPS_PER_HALVING = 4
STEPS = 20 * STEPS_PER_HALVING
#: With fewer strings than this above ``FEW_LEVEL``, a class accepts all of them.
FEW = 20
FEW_LEVEL = 2.0**-10


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """``start``, ``end`` and ``value`` (of ``group``) of each match, left to right without overlap.

    The text between the matches and the matches themselves alternate, so their
    lengths add up to the positions.
    """
    found = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )
    kind = "array<struct<start:bigint,end:bigint,value:string>>"
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(kind).alias("spans"))

    def step(done: Column, x: Column) -> Column:
        begin = done["at"] + x["gap"]
        end = begin + F.length(x["match"])
        span = F.struct(begin.alias("start"), end.alias("end"), x["value"].alias("value"))
        return F.struct(F.coalesce(end, done["at"]).alias("at"), F.when(
            x["match"].isNotNull(), F.concat(done["spans"], F.array(span))
        ).otherwise(done["spans"]).alias("spans"))

    spans = F.aggregate(found, start, step, lambda done: done["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(kind))


def upper_tail(z: Column) -> Column:
    """Chance that a standard normal value exceeds ``z`` (to 1e-7)."""
    x = F.abs(z) / F.sqrt(F.lit(2.0))
    t = 1 / (1 + 0.3275911 * x)
    series = F.lit(1.061405429)
    for factor in (-1.453152027, 1.421413741, -0.284496736, 0.254829592):
        series = series * t + factor
    half = series * t * F.exp(-x * x) / 2
    return F.when(z >= 0, half).otherwise(1 - half)


def randomness(value: Column, alphabet: Column) -> Column:
    """p-value of a string under the three tests, corrected for their number: small if it isn't random."""
    size, n = F.length(alphabet).cast("double"), F.length(value).cast("double")
    counts = F.transform(F.split(alphabet, ""), lambda c: n - F.length(F.call_function("replace", value, c)))
    squares = F.aggregate(counts, F.lit(0.0), lambda total, count: total + count * count)
    spread = 2 / (9 * (size - 1))
    chi = (F.pow((squares * size / n - n) / (size - 1), F.lit(1 / 3)) - (1 - spread)) / F.sqrt(spread)
    half = F.floor(size / 2).cast("int")
    halves = F.concat(F.call_function("repeat", F.lit("a"), half), F.call_function("repeat", F.lit("b"), size - half))
    switches = F.size(F.split(F.call_function("translate", value, alphabet, halves), "(?<=a)(?=b)|(?<=b)(?=a)")) - 1
    chance = 2 * half * (size - half) / (size * size)
    runs = (switches - (n - 1) * chance) / F.sqrt((n - 1) * chance * (1 - chance))
    codes = F.transform(F.split(value, ""), lambda c: F.call_function("instr", alphabet, c) - (size + 1) / 2)
    products = F.zip_with(codes, F.slice(codes, F.lit(2), F.size(codes)), lambda x, y: x * F.coalesce(y, F.lit(0.0)))
    serial = F.aggregate(products, F.lit(0.0), lambda total, x: total + x) / ((size * size - 1) / 12) / F.sqrt(n - 1)
    tails = F.transform(F.array(chi, F.abs(runs), F.abs(serial)), upper_tail)
    return F.least(F.lit(1.0), 3 * F.least(tails[0], 2 * tails[1], 2 * tails[2]))


def encoding(value: Column) -> Column:
    """Number of the first encoding that fits a string."""
    chosen = F.when(value.rlike(ALPHABETS[0][0]), 0)
    for i, (pattern, _) in enumerate(ALPHABETS[1:-1], 1):
        chosen = chosen.when(value.rlike(pattern), i)
    return chosen.otherwise(len(ALPHABETS) - 1)


def key_runs(text: Column) -> Column:
    """Long key-like runs: ``start``, ``end``, ``stratum`` (encoding and length class) and ``p``."""
    alphabets = F.array(*[F.lit(alphabet) for _, alphabet in ALPHABETS])
    runs = F.transform(
        matches(text, KEY_RUN),
        lambda x: F.struct(
            x["start"].alias("start"),
            x["end"].alias("end"),
            x["value"].alias("value"),
            encoding(x["value"]).alias("encoding"),
        ),
    )
    length_class = lambda x: F.least(F.floor(F.log2(F.length(x["value"]) / 20) * 2), F.lit(99))
    return F.transform(
        runs,
        lambda x: F.struct(
            x["start"].alias("start"),
            x["end"].alias("end"),
            (x["encoding"] * 100 + length_class(x)).cast("int").alias("stratum"),
            randomness(x["value"], F.get(alphabets, x["encoding"])).alias("p"),
        ),
    )


def acceptance_levels(documents: DataFrame, false_share: float = 0.1) -> dict[int, float]:
    """Per stratum, the smallest p-value at which at most ``false_share`` of the accepted strings aren't random."""
    runs = documents.select(F.explode(key_runs(F.coalesce("text", F.lit("")))).alias("run"))
    halvings = -F.log2(F.greatest(F.col("run.p"), F.lit(2.0**-30)))
    step = F.least(F.floor(halvings * STEPS_PER_HALVING), F.lit(STEPS)).cast("int")
    counted = runs.groupBy(F.col("run.stratum").alias("stratum"), step.alias("step")).count().collect()
    levels = {}
    for stratum in {row["stratum"] for row in counted}:
        counts = {row["step"]: row["count"] for row in counted if row["stratum"] == stratum}
        random = 2 * sum(n for s, n in counts.items() if s < STEPS_PER_HALVING)
        few = round(-log2(FEW_LEVEL) * STEPS_PER_HALVING)
        if sum(n for s, n in counts.items() if s < few) < FEW:
            levels[stratum] = FEW_LEVEL
            continue
        levels[stratum] = 0.5
        for s in range(STEPS, STEPS_PER_HALVING, -1):
            level = 2.0 ** (-s / STEPS_PER_HALVING)
            accepted = sum(n for k, n in counts.items() if k < s)
            if accepted and accepted - random * (1 - level) <= false_share * accepted:
                levels[stratum] = level
                break
    return levels


def _long_enough(spans: Column, least: int) -> Column:
    return F.filter(spans, lambda x: F.length(x["value"]) >= least)


def _of_kind(kind: str) -> Column:
    return F.filter("secrets", lambda x: x["kind"] == kind)


def secret_spans(documents: DataFrame, false_share: float = 0.1) -> Column:
    """``start``, ``order``, ``end`` and ``kind`` of every secret in ``text``, in that order, as an array."""
    levels = acceptance_levels(documents, false_share)
    text = F.coalesce(F.col("text"), F.lit(""))

    def spans(found: Column, order: int, kind: str) -> Column:
        return F.transform(
            found,
            lambda x: F.struct(
                x["start"].alias("start"), F.lit(order).alias("order"), x["end"].alias("end"), F.lit(kind).alias("kind")
            ),
        )

    parts = []
    for order, (kind, (pattern, group, least)) in enumerate(KINDS.items()):
        parts.append(spans(_long_enough(matches(text, pattern, group), least), order, kind))
    if levels:
        level = F.create_map(*[F.lit(x) for pair in levels.items() for x in pair])
        parts.append(spans(F.filter(key_runs(text), lambda x: x["p"] >= level[x["stratum"]]), len(KINDS), RANDOM))
    return F.array_sort(F.concat(*parts))


def mask_secrets(documents: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """``documents`` with each secret in ``text`` replaced by ``mask``; overlapping ones share a mask."""
    none = F.array().cast("array<struct<start:bigint,end:bigint>>")

    def join(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        merged = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        own = F.struct(span["start"].alias("start"), span["end"].alias("end"))
        return (
            F.when(F.size(done) == 0, F.array(own))
            .when(span["start"] <= last["end"], F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(merged)))
            .otherwise(F.concat(done, F.array(own)))
        )

    merged = F.aggregate(secret_spans(documents), none, join)
    begins = F.concat(F.array(F.lit(0).cast("bigint")), F.col(f"{MASKED}.end"))
    ends = F.concat(F.col(f"{MASKED}.start"), F.array(F.length("text").cast("bigint")))
    between = F.zip_with(begins, ends, lambda a, b: F.substring(F.col("text"), (a + 1).cast("int"), (b - a).cast("int")))
    masked = F.when(F.size(MASKED) > 0, F.array_join(between, mask)).otherwise(F.col("text"))
    return documents.withColumn(MASKED, merged).select(
        *[masked.alias("text") if name == "text" else F.col(name) for name in documents.columns if name != "masked_spans"],
        F.size(MASKED).cast("long").alias("masked_spans"),
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = documents.withColumn("secrets", secret_spans(documents))

    def written(spans: Column) -> Column:
        places = F.transform(
            spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))
        )
        return F.array_join(places, ",")

    base = F.filter("secrets", lambda x: x["kind"] != RANDOM)
    return found.select(
        "doc_id",
        *[F.size(_of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(written(base).cast("binary"), 256).alias("base_sha256"),
        written(F.col("secrets")).alias("spans"),
    )
