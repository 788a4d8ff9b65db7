"""Checks on landed files before and after ingest.

Each audit is a per-row projection over a landing log, plus a per-path
aggregate where a path's versions must be compared.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from typedocs.functions.bulletin import FIELD_ORDER, Rule, date_errors
from typedocs.functions.text import decode_utf8, is_hidden_name, is_valid_utf8, strip
from typedocs.operators.extract import landing_fields
from typedocs.sources.json_records import CORRUPT_FIELD, PARSE_OPTIONS, PARSE_SCHEMA, value_sequence
from typedocs.sources.schemas import JSON_SCHEMA
from typedocs.sources.landing import (
    LANDING_KEY,
    day_date,
    last_version_keys,
    pick,
    spread,
    utc_day,
    with_document,
)

BOM = "EFBBBF"
_VALUES = T.ArrayType(T.StringType())


def _occurrences(text: Column, needle: str) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit(needle), F.lit("")))) / len(needle)


def text_file_audit(files: DataFrame) -> DataFrame:
    """Per path, at its last version: empty, hidden, valid UTF-8, byte-order mark,
    kind of line ends and whether the title would be blank. Every landing is
    checked where it is read; only the small results are shuffled to pick
    each path's last version."""
    doc = decode_utf8("content")
    crlf = _occurrences(doc, "\r\n")
    cr = _occurrences(doc, "\r") - crlf
    lf = _occurrences(doc, "\n") - crlf
    kinds = (crlf > 0).cast("int") + (cr > 0).cast("int") + (lf > 0).cast("int")
    line_end = (
        F.when(kinds == 0, "none").when(kinds > 1, "mixed")
        .when(crlf > 0, "crlf").when(lf > 0, "lf").otherwise("cr")
    )
    checked = spread(files).select(
        *LANDING_KEY,
        (F.col("size_bytes") == 0).alias("empty"),
        is_hidden_name("path").alias("hidden"),
        is_valid_utf8("content").alias("utf8"),
        (F.substring("content", 1, 3) == F.unhex(F.lit(BOM))).alias("bom"),
        line_end.alias("line_end"),
        (strip(doc) == "").alias("title_blank"),
    )
    return pick(checked, last_version_keys(files)).drop("landed_at")


def _fits(text: Column) -> Column:
    parsed = F.from_json(text, PARSE_SCHEMA, PARSE_OPTIONS)
    return parsed.isNotNull() & parsed[CORRUPT_FIELD].isNull()


def json_file_audit(files: DataFrame) -> DataFrame:
    """Per path, at its last version: shape (object, array, lines, invalid), the
    number of objects, whether every value fits the schema, and how many
    objects a multi-line reader would silently drop."""
    content = F.col("content")
    lead = F.regexp_extract(content, r"^\s*(\S)", 1)
    elements = F.from_json(content, _VALUES)
    shape = (
        F.when((F.size("values") == 1) & (lead == "{"), "object")
        .when((F.size("values") == 1) & (lead == "["), "array")
        .when(F.size("values") >= 2, "lines")
        .otherwise("invalid")
    )
    objects = (
        F.when(F.col("shape") == "object", 1)
        .when(F.col("shape") == "array", F.size(elements))
        .when(F.col("shape") == "lines", F.size("values"))
        .otherwise(0)
    ).cast("bigint")
    typed_ok = (
        F.when(F.col("shape") == "object", _fits(content))
        .when(F.col("shape") == "array", F.forall(elements, _fits))
        .when(F.col("shape") == "lines", F.forall("values", _fits))
        .otherwise(False)
    )
    split = spread(files.select(*LANDING_KEY, "content")).withColumn("values", value_sequence(content))
    shaped = split.withColumn("shape", shape)
    checked = shaped.select(
        *LANDING_KEY, "shape", objects.alias("objects"), typed_ok.alias("typed_ok"),
    ).withColumn(
        "lost", F.when(F.col("shape") == "lines", F.col("objects") - 1).otherwise(0).cast("bigint")
    )
    return pick(checked, last_version_keys(files)).drop("landed_at")


#: JSON's names for the types that Spark finds in a value.
JSON_TYPES = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null", "ARRAY": "array", "OBJECT": "object"}


def json_key_inventory(files: DataFrame) -> DataFrame:
    """Every key of the objects in JSON files, by the type of its value: whether
    the fixed schema knows it, in how many objects and files it stands, and when it first landed.

    Each path counts at its last version, with all objects of an array or of
    JSON Lines; only their own keys count, not those of objects inside them.
    """
    split = spread(files.where(~is_hidden_name("path")).select(*LANDING_KEY, "content")).withColumn("values", value_sequence(F.col("content")))
    is_array = (F.size("values") == 1) & F.get("values", F.lit(0)).startswith("[")
    values = F.when(is_array, F.try_parse_json(F.get("values", F.lit(0))).cast("array<variant>")).otherwise(F.transform("values", F.try_parse_json))
    objects = split.select(*LANDING_KEY, F.posexplode(values).alias("place", "value")).where(F.schema_of_variant("value").startswith("OBJECT"))
    keys = objects.select(*LANDING_KEY, "place", F.explode(F.col("value").cast("map<string,variant>")).alias("key", "value"))
    found = F.regexp_extract(F.schema_of_variant("value"), "^[A-Z]+", 0)
    kind = F.coalesce(*[F.when(found == name, kind) for name, kind in JSON_TYPES.items()], F.lit("number"))
    # Without the hint, Spark takes the keys of a well compressed log for a small table and sends them all through the driver.
    typed = keys.select(*LANDING_KEY, "place", "key", kind.alias("type")).hint("merge")
    current = pick(typed, last_version_keys(files, include_hidden=False))
    per_file = current.groupBy(*LANDING_KEY, "key", "type").agg(F.count("*").alias("objects"))
    return per_file.groupBy("key", "type").agg(F.sum("objects").alias("objects"), F.count("*").alias("files"), F.min("landed_at").alias("first_landed_at")).select(
        "key", "type", F.col("key").isin(JSON_SCHEMA.fieldNames()).alias("in_schema"), "objects", "files", "first_landed_at"
    )


def rewritten_files(text_files: DataFrame, json_files: DataFrame) -> DataFrame:
    """Paths landed two or more times, per folder, and whether the content changed."""
    def versions(files: DataFrame, folder: str) -> DataFrame:
        return files.select(
            F.lit(folder).alias("folder"), "path", "landed_at", F.sha2(F.col("content"), 256).alias("h")
        )

    both = versions(text_files, "text").unionByName(versions(json_files, "json"))
    grouped = both.groupBy("folder", "path").agg(
        F.count_distinct("landed_at").alias("versions"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
        (F.count_distinct("h") > 1).alias("changed"),
    )
    return grouped.where(F.col("versions") >= 2)


def bulletin_signals(files: DataFrame, threshold: int = 2) -> DataFrame:
    """How many bulletin markers each landed document carries, and whether that
    makes it a bulletin (``signals >= threshold``)."""
    fields = ["classcode", "start_date", "salary_start", "duties", "req"]
    got = landing_fields(files, fields)
    signals = sum(F.col(f).isNotNull().cast("int") for f in fields)
    return got.select(*LANDING_KEY, signals.alias("signals")).withColumn(
        "is_bulletin", F.col("signals") >= threshold
    )


def date_conversion_errors(files: DataFrame) -> DataFrame:
    """Landings whose opening or closing date matched but is not a real date,
    one row per such field: what strict mode would stop on."""
    docs = with_document(files.select(*LANDING_KEY, "content"))
    errs = docs.select(*LANDING_KEY, F.explode(date_errors("value")).alias("field"))
    return errs.dropDuplicates([*LANDING_KEY, "field"])


def landing_delays(text_files: DataFrame, json_files: DataFrame, age_limit_days: float = 7.0) -> DataFrame:
    """Per folder and UTC landing day: distinct landings, the mean and largest
    delay between a file's modification and its landing (hours), and how many
    landed already older than the age limit a file stream applies.

    Reads only key columns; one aggregate per (folder, day) with map-side
    combine. Use it to choose ``maxFileAge``.
    """
    def delays(files: DataFrame, folder: str) -> DataFrame:
        keys = files.select("path", "landed_at", "modified_at").distinct()
        hours = (F.unix_micros("landed_at") - F.unix_micros("modified_at")) / F.lit(3_600_000_000)
        return keys.select(F.lit(folder).alias("folder"), utc_day("landed_at").alias("d"), hours.alias("h"))

    both = delays(text_files, "text").unionByName(delays(json_files, "json"))
    per_day = both.groupBy("folder", "d").agg(
        F.count(F.lit(1)).alias("files"),
        F.avg("h").alias("mean_delay_hours"),
        F.max("h").alias("max_delay_hours"),
        F.count(F.when(F.col("h") > age_limit_days * 24, 1)).alias("over_age_limit"),
    )
    return per_day.select("folder", day_date("d").alias("day"), "files", "mean_delay_hours",
                          "max_delay_hours", "over_age_limit")


def extraction_coverage(files: DataFrame) -> DataFrame:
    """Per UTC landing month and bulletin field: non-empty, non-hidden landed
    documents, how many of them had the field extracted, and the share.

    A drop in one field's share after some month is the first sign that
    bulletins changed their layout. One aggregate per month with map-side
    combine; the fields are turned into rows after aggregating.
    """
    fields = [f for f in FIELD_ORDER if f not in ("position", "application_location")]
    docs = files.where((F.col("size_bytes") > 0) & ~is_hidden_name("path"))
    got = landing_fields(docs, fields)
    month = F.trunc(day_date(utc_day("landed_at")), "month")
    per_month = got.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("documents"),
        *[F.count(F.col(f)).alias(f) for f in fields],
    )
    rows = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("extracted")) for f in fields]))
    out = per_month.select("month", "documents", rows.alias("r"))
    return out.select(
        "month", "r.field", "documents", "r.extracted",
        (F.col("r.extracted") / F.col("documents")).alias("share"),
    )


def rule_change_impact(files: DataFrame, own_rules: Mapping[str, Rule]) -> DataFrame:
    """Per field: landed documents whose value stays the same, is gained, lost
    or changed when ``own_rules`` take the place of the bundled rules.

    Old and new values are read in one pass, and only those of fields that
    have a new rule; all others stay the same by definition.
    """
    after = {f"{name}_after": rule for name, rule in own_rules.items()}
    before = [name for name in own_rules if name in FIELD_ORDER]
    got = landing_fields(files, [*before, *after], own_rules=after)
    counts = []
    for name in dict.fromkeys([*FIELD_ORDER, *own_rules]):
        old = F.col(name) if name in before else F.lit(None)
        new = F.col(f"{name}_after") if name in own_rules else old
        kinds = {
            "same": old.eqNullSafe(new),
            "gained": old.isNull() & new.isNotNull(),
            "lost": old.isNotNull() & new.isNull(),
            "changed": old.isNotNull() & new.isNotNull() & (old != new),
        }
        counts.append(F.struct(F.lit(name).alias("field"), *[F.count_if(kind).alias(k) for k, kind in kinds.items()]))
    return got.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))
