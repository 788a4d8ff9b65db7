"""Parse JSON bulletin files held in a string column into typed records.

This gives the records Spark's multi-line JSON reader gives for a file, but
for a column of file contents, so that each record keeps its file's path and
landing time (a landing log stores contents, not files). It is built from
Spark's own JSON parser (``from_json`` in permissive mode), so values convert
exactly as in the file reader:

* an object gives one record; JSON Lines give only their first object;
* an array gives one record per element, none when empty;
* text that is not JSON (also a cut-off file) gives one all-null record;
* blank content gives no record;
* a string field keeps a JSON string as is and any other value as its compact
  JSON text; a value that fits no type is null and marks the record corrupt;
* one corrupt element marks every record of its array corrupt, as the file
  reader does.

Everything is per row: no shuffle, and a file never leaves its task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from typedocs.sources.schemas import JSON_SCHEMA

CORRUPT_FIELD = "_corrupt_record"
PARSE_SCHEMA = T.StructType(JSON_SCHEMA.fields + [T.StructField(CORRUPT_FIELD, T.StringType())])
PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_FIELD,
    "dateFormat": "yyyy-MM-dd",
    "allowNonNumericNumbers": "false",
}


def _parse_object(text: Column) -> Column:
    return F.from_json(text, PARSE_SCHEMA, PARSE_OPTIONS)


def json_values(content: Column) -> Column:
    """Array of parsed record structs for one JSON document (see module doc)."""
    lead = F.regexp_extract(content, r"^\s*(\S)", 1)
    elements = F.from_json(content, T.ArrayType(T.StringType()))
    texts = (
        F.when(content.isNull() | (lead == ""), F.array().cast("array<string>"))
        .when((lead == "[") & elements.isNotNull(), elements)
        .otherwise(F.array(content))
    )
    return F.transform(texts, _parse_object)


#: Set after each value of a sequence; long enough that no document holds it by chance.
VALUE_END = "~end of value 5f1c09d27b~"
#: Everything up to white space between two JSON values, strings taken whole.
_TO_NEXT_VALUE = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\s]++|(?<![^,:\[{])\s++|\s++(?=[,:\]}]|\z))*+)\s++'
)


def value_sequence(content: Column) -> Column:
    """The JSON values of a text that holds one or more of them, separated by
    white space only, as an array of texts; null for any other text.

    A mark is set after each value and all is read as one array. A stray
    bracket ends that array early and a misplaced mark shows in a value, so
    neither passes.
    """
    trimmed = F.regexp_replace(content, r"^\s+|\s+$", "")
    marked = F.regexp_replace(trimmed, _TO_NEXT_VALUE, f'$1,"{VALUE_END}",')
    parts = F.from_json(F.concat(F.lit("["), marked, F.lit(f',"{VALUE_END}"]')), T.ArrayType(T.StringType()))
    values, ends = F.filter(parts, lambda x, i: i % 2 == 0), F.filter(parts, lambda x, i: i % 2 == 1)
    clean = F.forall(values, lambda x: x.isNull() | ~x.contains(VALUE_END))
    whole = (F.size(values) == F.size(ends)) & F.forall(ends, lambda x: x == VALUE_END) & clean
    return F.when(F.coalesce(whole, F.lit(False)), values)


def explode_json_records(
    df: DataFrame,
    content: str = "content",
    keep: list[str] | None = None,
    index: str | None = None,
    readable: str | None = None,
) -> DataFrame:
    """One row per record of the JSON document in ``content``.

    Adds the 16 schema fields and ``corrupt``; keeps the columns in ``keep``.
    With ``index`` set, also adds the record's 0-based position in its document.
    Where the column ``readable`` is given and not true, a document counts as
    text that is not JSON, without a call of the parser, which is slow to fail.
    """
    keep = keep or []
    values = json_values(F.col(content))
    if readable:
        values = F.when(F.col(readable), values).otherwise(F.array(_parse_object(F.lit("!"))))
    parsed = df.select(*keep, values.alias("_records"))
    parsed = parsed.withColumn(
        "_file_corrupt", F.exists("_records", lambda r: r[CORRUPT_FIELD].isNotNull())
    )
    pos = index or "_pos"
    exploded = parsed.select(
        *keep, "_file_corrupt", F.posexplode("_records").alias(pos, "_r")
    )
    cols = [F.col("_r")[name].alias(name) for name in JSON_SCHEMA.fieldNames()]
    out = exploded.select(*keep, *([F.col(pos)] if index else []), *cols,
                          F.col("_file_corrupt").alias("corrupt"))
    return out


def explode_json_lines(
    df: DataFrame,
    content: str = "content",
    keep: list[str] | None = None,
    index: str | None = None,
) -> DataFrame:
    """Read each document line by line: one JSON value per line.

    Lines are split at LF, a CR before the LF is white space; blank lines give
    nothing. A line holding exactly one object gives one record, exactly one
    array one per element; any other line gives one all-null record marked
    corrupt. ``line`` is the 1-based line number; with ``index`` set, also
    adds each record's 0-based position in its line.
    """
    keep = keep or []
    lines = df.select(*keep, F.posexplode(F.split(F.col(content), "\n")).alias("_i", "_text"))
    lines = lines.where(F.col("_text").rlike(r"(?U)\S")).withColumn("line", (F.col("_i") + 1).cast("bigint"))
    # Only an object or an array gives records. Most lines of a file with one
    # value over many lines are neither, as their first and last characters tell.
    bare = F.btrim("_text", F.lit(" \t\u000b\f\r"))
    closed = (bare.startswith("{") & bare.endswith("}")) | (bare.startswith("[") & bare.endswith("]"))
    # A line must hold exactly one JSON value; anything else (trailing text
    # after an object, say) is read as text that is not JSON.
    whole = F.size(value_sequence(F.when(closed, F.col("_text")))) == 1
    return explode_json_records(lines.withColumn("_whole", whole), "_text", keep=keep + ["line"], index=index, readable="_whole")
