"""Extraction and conforming jobs over documents and landing logs.

All of these are narrow projections except the drop of logged copies, which
runs after extraction so the shuffle carries extracted fields rather than
raw file contents.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from typedocs.functions.bulletin import FIELD_ORDER, Rule, extract_bulletin_fields, selection_text
from typedocs.functions.text import flatten, flatten_lf_join
from typedocs.sources.json_records import explode_json_lines, explode_json_records
from typedocs.sources.landing import LANDING_KEY, distinct_landings, key_columns, pick, spread, with_document
from typedocs.sources.schemas import RECORD_FIELDS

# Fields the record needs from the text rules (position is not in the record).
RECORD_RULES = [
    "file_name", "start_date", "end_date", "salary_start", "salary_end", "classcode", "req",
    "notes", "duties", "selection", "experience_length", "education_length",
    "application_location",
]

TEXT, JSON = "text", "json"


def _picked(rows: DataFrame, keys: DataFrame | None) -> DataFrame:
    return distinct_landings(rows) if keys is None else pick(rows, keys)


def flatten_landings(files: DataFrame, join_lf: bool = False, keys: DataFrame | None = None) -> DataFrame:
    """``path, landed_at, flat``: each distinct landing's document on one line
    (only the landings in ``keys``, when given)."""
    docs = with_document(spread(files.select(*LANDING_KEY, "content")))
    flat = flatten_lf_join("value") if join_lf else flatten("value")
    return _picked(docs.select(*LANDING_KEY, flat.alias("flat")), keys)


def landing_fields(
    files: DataFrame,
    fields: list[str] | None = None,
    on_error: str = "null",
    keys: DataFrame | None = None,
    own_rules: Mapping[str, Rule] | None = None,
) -> DataFrame:
    """``path, landed_at`` and the bulletin fields of each distinct landing,
    with ``own_rules`` in place of the bundled ones or beside them.

    With ``keys`` (``path, landed_at`` and any extra columns), only those
    landings are kept, chosen after extraction so no file content is shuffled.
    """
    wanted = fields or list(dict.fromkeys([*FIELD_ORDER, *(own_rules or {})]))
    docs = with_document(spread(files.select(*key_columns(files), "content")))
    out = extract_bulletin_fields(docs, "value", wanted, on_error=on_error, own_rules=own_rules)
    return _picked(out.select(*key_columns(files), *wanted), keys)


def document_fields(docs: DataFrame, key: str, text: str, on_error: str = "null") -> DataFrame:
    """The bulletin fields of a table of documents, keeping its key column."""
    out = extract_bulletin_fields(spread(docs.select(key, text)), text, on_error=on_error)
    return out.select(key, *FIELD_ORDER)


def conform(df: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Project to the 13 record columns, in order, with fixed types.

    An array ``selection`` is written as ``[a, b]``; ``experience_length`` is
    read from its own column, never from ``exp_type``.
    """
    extra = extra or []
    cols = []
    for name, dtype in RECORD_FIELDS:
        c = F.col(name)
        if name == "selection" and df.schema[name].dataType.typeName() == "array":
            c = selection_text(c)
        cols.append(c.cast(dtype).alias(name))
    return df.select(*extra, *cols)


def text_records(files: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Records of text files: one per non-empty landing (in ``keys``, when
    given), as ``path, landed_at``, the extra columns of ``keys`` and the 13
    record columns. Copies of a landing give one record."""
    nonempty = files.where(F.col("size_bytes") > 0)
    fields = landing_fields(nonempty, RECORD_RULES, keys=keys)
    extra = [c for c in fields.columns if c not in RECORD_RULES]
    return conform(fields, extra=extra)


def json_records(files: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Records of JSON files (16 schema fields and ``corrupt``), one per object,
    with ``path, landed_at`` and the extra columns of ``keys``.

    Files are parsed where they are read; the landings in ``keys`` are picked
    from the parsed records, whose position in their file keeps equal objects
    of one file apart while copies of a logged landing are dropped.
    """
    parsed = explode_json_records(
        spread(files.select(*key_columns(files), "content")), "content", keep=key_columns(files), index="_record"
    )
    return _picked(parsed, keys).drop("_record")


def json_line_records(files: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Records of JSON files read line by line, with their 1-based ``line``."""
    parsed = explode_json_lines(
        spread(files.select(*LANDING_KEY, "content")), "content", keep=LANDING_KEY, index="_record"
    )
    return _picked(parsed, keys).drop("_record")


def union_records(text: DataFrame, json: DataFrame) -> DataFrame:
    """Both branches' 13-column records together, matched by name; repeats stay."""
    return conform(text).unionByName(conform(json))
