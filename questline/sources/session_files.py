"""Ingest of uploaded saved-session files (``NAME = { {["key"] = value, ...}, ... }``).

Each file is one row (its whole text), so parsing spreads over tasks by file
and never needs more than one file in memory.  The text is parsed with
native column expressions only:

1. Tokenise with one regular expression into quoted strings, ``--``
   comments, words, numbers and single characters; drop the comments.
2. Check the grammar on a one-letter-per-token *shape* string by reducing
   it from the inside out (``["k"] = value`` -> field, ``{fields}`` -> table,
   once per nesting level) and matching the result against
   ``NAME = { table, ... }``.  Truncated text, an HTML error page or stray
   tokens fail here.
3. Rewrite the tokens as JSON (``=`` -> ``:``, ``nil`` -> ``null``, key
   brackets and trailing commas dropped, strings and numbers in JSON's
   notation, the outer table as an array) and read it with ``from_json`` into
   typed records with real maps, without the entries that are ``nil``.

Strings are taken whole, so names holding ``=``, ``,``, ``:``, ``nil`` or
any Unicode text keep their exact value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from questline.schemas import SESSION_RECORD, SESSION_RECORD_FIELDS

# Possessive, as Java's matcher would otherwise call itself once for every escape.
_STRING = r'"[^"\\]*+(?:\\(?s:.)[^"\\]*+)*+"'
_COMMENT = r"--[^\n]*"
_WORD = r"[A-Za-z_][A-Za-z0-9_]*"
_NUMBER = r"-?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"
TOKEN = f"{_STRING}|{_COMMENT}|{_WORD}|{_NUMBER}|\\S"

BOM = "^\\x{FEFF}"
_WHOLE_POWER = r"^[^.eE]*(?:\.0*)?[eE]\+?\d{1,2}$"
# Escaped bytes next to each other are read together, as they may form one character.
_STRING_PART = r"(?s)(?:\\\d{1,3})++|\\.|[^\\]++"
_ESCAPES = {"n": "\n", "t": "\t", "r": "\r", "a": "\a", "b": "\b", "f": "\f", "v": "\v"}

RECORDS_TYPE = T.ArrayType(SESSION_RECORD)

#: Tables within each other that the client itself can load at most.
MOST_NESTED = 200


def read_session_file_folder(spark: SparkSession, path: str, account_name: str | None = None) -> DataFrame:
    """Raw files under ``path``, one row per file with its whole text and path.

    Gives the columns of the ``session_files`` table: ``upload_id`` is a
    stable hash of the file path, ``uploaded_at`` the file's modification time.
    """
    raw = spark.read.text(path, wholetext=True).select(
        F.col("value").alias("body"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_modification_time").alias("_mtime"),
    )
    return raw.select(
        F.xxhash64("_path").alias("upload_id"),
        F.lit(account_name).cast("string").alias("account_name")
        if account_name is not None
        else F.regexp_extract("_path", r"([^/]+)/[^/]+$", 1).alias("account_name"),
        F.regexp_extract("_path", r"([^/]+)$", 1).alias("file_name"),
        F.col("_mtime").cast("timestamp_ntz").alias("uploaded_at"),
        "body",
    )


def _tokens(body: Column) -> Column:
    text = F.regexp_replace(body, BOM, "")
    found = F.regexp_extract_all(text, F.lit(f"({TOKEN})"), 1)
    return F.filter(found, lambda t: ~t.startswith("--"))


def _shape_char(t: Column) -> Column:
    return (
        F.when(t.startswith('"'), F.lit("s"))
        .when(t.isin("true", "false"), F.lit("b"))
        .when(t == "nil", F.lit("z"))
        .when(t.rlike(f"^{_WORD}$"), F.lit("w"))
        .when(t.rlike(f"^{_NUMBER}$"), F.lit("n"))
        .when(t.isin("{", "}", "[", "]", "=", ","), t)
        .when(t == ";", F.lit(","))
        .otherwise(F.lit("?"))
    )


def _nesting(shape: Column) -> Column:
    """How many tables lie within each other at most."""
    braces = F.split(F.regexp_replace(shape, r"[^{}]", ""), "")
    start = F.struct(F.lit(0).alias("open"), F.lit(0).alias("most"))

    def step(seen: Column, brace: Column) -> Column:
        now = seen["open"] + F.when(brace == "{", 1).when(brace == "}", -1).otherwise(0)
        return F.struct(now.alias("open"), F.greatest(seen["most"], now).alias("most"))

    return F.aggregate(braces, start, step)["most"]


def _grammar_ok(shape: Column) -> Column:
    inner = F.regexp_extract(shape, r"^w=\{(.*)\}$", 1)

    def close_level(reduced: Column, _: Column) -> Column:
        fields = F.regexp_replace(reduced, r"\[s\]=[nbzsM]", "F")
        return F.regexp_replace(fields, r"\{(?:F(?:,F)*+,?)?\}", "M")

    nesting = _nesting(shape)
    levels = F.sequence(F.lit(1), F.least(F.greatest(nesting, F.lit(1)), F.lit(MOST_NESTED)))
    tables = F.aggregate(levels, inner, close_level)
    whole = shape.rlike(r"^w=\{.*\}$") & tables.rlike(r"^(?:M(?:,M)*+,?)?$")
    return whole & (nesting <= MOST_NESTED)


def _unescaped(part: Column) -> Column:
    """The text that one part of a string stands for."""
    digits = F.regexp_extract_all(part, F.lit(r"\\(\d{1,3})"), F.lit(1))
    octets = F.transform(digits, lambda d: F.lpad(F.hex(d.cast("int")), 2, "0"))
    text = F.when(part.rlike(r"^\\\d"), F.decode(F.unhex(F.array_join(octets, "")), "UTF-8"))
    for letter, meaning in _ESCAPES.items():
        text = text.when(part == "\\" + letter, F.lit(meaning))
    return text.when(part.startswith("\\"), F.substring(part, 2, 1)).otherwise(part)


def _string_as_json(t: Column) -> Column:
    """A quoted string in JSON's notation, its escapes read once from left to right."""
    inside = F.substr(t, F.lit(2), F.length(t) - 2)
    parts = F.regexp_extract_all(inside, F.lit(_STRING_PART), F.lit(0))
    text = F.array_join(F.transform(parts, _unescaped), "")
    written = F.to_json(F.array(text))
    return F.when(t.rlike(r"[\\\x00-\x1f]"), F.substr(written, F.lit(2), F.length(written) - 2)).otherwise(t)


def _number_as_json(t: Column) -> Column:
    """A number in JSON's notation; whole numbers lose their decimal point, so that they fit whole fields."""
    plain = F.when(t.rlike(_WHOLE_POWER), t.cast("double").cast("decimal(38,0)").cast("string")).otherwise(t)
    plain = F.regexp_replace(plain, r"^(-?)0*(?=\d)", "$1")
    plain = F.regexp_replace(plain, r"^(-?)\.", "$10.")
    return F.regexp_replace(plain, r"\.0*(?=$|[eE])", "")


def _json_text(tokens: Column) -> Column:
    # Each token is paired with the one after it up front, so the lambda below
    # never refers back to the whole array (which would re-tokenise per element).
    following = F.concat(F.slice(tokens, 2, F.size(tokens)), F.array(F.lit(None).cast("string")))
    pairs = F.arrays_zip(tokens.alias("t"), following.alias("n"))

    def piece(p: Column, i: Column) -> Column:
        t, nxt = p["t"], p["n"]
        return (
            F.when(i < 2, F.lit(""))
            .when(i == 2, F.lit("["))
            .when(nxt.isNull(), F.lit("]"))
            .when(t.isin("[", "]"), F.lit(""))
            .when(t == "=", F.lit(":"))
            .when(t == "nil", F.lit("null"))
            .when(t.isin(",", ";") & (nxt == "}"), F.lit(""))
            .when(t == ";", F.lit(","))
            .when(t.startswith('"'), _string_as_json(t))
            .when(t.rlike(f"^{_NUMBER}$"), _number_as_json(t))
            .otherwise(t)
        )

    return F.array_join(F.transform(pairs, piece), "")


def _without_nil(records: Column) -> Column:
    """Records whose maps hold no null values."""
    maps = [f.name for f in SESSION_RECORD.fields if isinstance(f.dataType, T.MapType)]

    def clean(record: Column) -> Column:
        for name in maps:
            record = record.withField(name, F.map_filter(record[name], lambda _, value: value.isNotNull()))
        return record

    return F.transform(records, clean)


def spread_uploads(files: DataFrame, tasks: int | None = None) -> DataFrame:
    """Uploads spread round-robin over ``tasks`` tasks (default: every core of the cluster).

    Parsing is CPU-bound per file, while a table of uploads may sit in a few
    large row groups; spreading the rows first lets every core parse.
    """
    n = tasks or files.sparkSession.sparkContext.defaultParallelism
    return files.repartition(max(1, n))


def parse_uploads(files: DataFrame, spread: bool = True) -> DataFrame:
    """Every upload with ``status``, ``reason`` and, when parsed, its typed ``records``."""
    if spread:
        files = spread_uploads(files)
    toks = files.select("*", _tokens(F.col("body")).alias("_tokens"))
    shaped = toks.select(
        "*",
        F.array_join(F.transform("_tokens", _shape_char), "").alias("_shape"),
    )
    checked = shaped.select("*", _grammar_ok(F.col("_shape")).alias("_grammar"))
    read = F.from_json(_json_text(F.col("_tokens")), RECORDS_TYPE)
    records = F.when(F.col("_grammar"), _without_nil(read))
    parsed = checked.select("*", records.alias("records"))
    blank = F.trim(F.regexp_replace(F.col("body"), BOM, "")) == ""
    reason = (
        F.when(blank, F.lit("empty body"))
        .when(~F.col("_shape").startswith("w={"), F.lit("not a saved-session list"))
        .when(~F.col("_grammar"), F.lit("truncated or malformed table"))
        .when(F.col("records").isNull(), F.lit("values do not fit the record schema"))
    )
    return parsed.select(
        *files.columns,
        F.when(F.col("records").isNotNull(), F.lit("parsed")).otherwise(F.lit("rejected")).alias("status"),
        F.when(F.col("records").isNull(), reason).alias("reason"),
        "records",
    )


def parse_session_files(uploads: DataFrame) -> DataFrame:
    """One row per saved record of each parsed upload, typed, with its 1-based position."""
    rows = uploads.filter(F.col("status") == "parsed").select(
        "upload_id", "uploaded_at", F.posexplode("records").alias("_pos", "_r")
    )
    return rows.select(
        "upload_id",
        (F.col("_pos") + 1).cast("int").alias("record_no"),
        *[F.col(f"_r.{name}").alias(name) for name, _ in SESSION_RECORD_FIELDS],
        "uploaded_at",
    )


def quarantine_bad_files(uploads: DataFrame) -> DataFrame:
    """Rejected uploads with the first 100 characters of the body and the reason.

    Takes the uploads with their ``body``, or already cut to a ``prefix``.
    """
    prefix = F.substring("body", 1, 100) if "body" in uploads.columns else F.col("prefix")
    return uploads.filter(F.col("status") == "rejected").select(
        "upload_id",
        "account_name",
        "file_name",
        prefix.alias("prefix"),
        "reason",
    )


def without_bodies(uploads: DataFrame) -> DataFrame:
    """Parsed uploads with each body cut to the 100-character prefix a reject report needs."""
    return uploads.withColumn("prefix", F.substring("body", 1, 100)).drop("body")


def upload_counts(uploads: DataFrame, dungeon_names: DataFrame) -> DataFrame:
    """Per upload: status and the rows it gives each staging table (0 when rejected)."""
    per_record = uploads.select(
        "upload_id",
        F.explode_outer("records").alias("_r"),
    )
    sized = per_record.select(
        "upload_id",
        F.when(F.col("_r").isNotNull(), 1).otherwise(0).alias("_s"),
        F.coalesce(F.size("_r.zoneDurations"), F.lit(0)).alias("_z"),
        F.coalesce(F.size("_r.spellCombatCount"), F.lit(0)).alias("_c"),
        F.coalesce(F.size("_r.spellProfessionCount"), F.lit(0)).alias("_p"),
    )
    sizes = sized.groupBy("upload_id").agg(
        F.sum("_s").cast("int").alias("sessions"),
        F.sum("_z").cast("int").alias("zone_rows"),
        F.sum("_c").cast("int").alias("combat_spell_rows"),
        F.sum("_p").cast("int").alias("profession_spell_rows"),
    )
    zone_names = per_record.select("upload_id", F.explode(F.map_keys("_r.zoneDurations")).alias("zone"))
    dungeons = (
        zone_names.join(dungeon_names, zone_names["zone"] == dungeon_names["dungeon_name"], "left_semi")
        .groupBy("upload_id")
        .agg(F.count(F.lit(1)).cast("int").alias("dungeon_rows"))
    )
    status = uploads.select("upload_id", "status")
    joined = status.join(sizes, "upload_id", "left").join(dungeons, "upload_id", "left")
    zero = F.lit(0)
    return joined.select(
        "upload_id",
        "status",
        F.coalesce("sessions", zero).cast("int").alias("sessions"),
        F.coalesce("zone_rows", zero).cast("int").alias("zone_rows"),
        F.coalesce("dungeon_rows", zero).cast("int").alias("dungeon_rows"),
        F.coalesce("combat_spell_rows", zero).cast("int").alias("combat_spell_rows"),
        F.coalesce("profession_spell_rows", zero).cast("int").alias("profession_spell_rows"),
    )


def latest_sessions(parsed: DataFrame) -> DataFrame:
    """One record per ``(character, date)``: the one from the latest upload (larger id on ties)."""
    keyed = parsed.filter(F.col("character").isNotNull() & F.col("date").isNotNull())
    newest = Window.partitionBy("character", "date").orderBy(
        F.col("uploaded_at").desc_nulls_last(), F.col("upload_id").desc(), F.col("record_no").desc()
    )
    return keyed.withColumn("_pick", F.row_number().over(newest)).filter(F.col("_pick") == 1).drop("_pick")
