"""Rule kinds: parameterised Column -> Column extractors.

A rule set (see :mod:`typedocs.functions.bulletin`) is a mapping of output
name to a rule applied to a document. Every rule kind here is built from
native Spark expressions (``regexp_substr``, ``regexp_extract``,
``try_to_date``...), so no Python runs per row and the whole extraction fuses
into one code-generated stage.

Conventions shared by all rules:

* A rule reads the *flattened* document (one line) unless it says otherwise.
* No match gives null. An empty section that did match gives ''.
* A literal ``guard`` (text that every match must contain) is tested first
  with a byte-level ``contains``; documents without it skip the regex, which
  saves decoding and scanning most non-matching documents.
* Sections are matched with an anchored atomic prefix,
  ``^(?>.*?START)(.*)END``: the first start marker is fixed once, so a
  document with thousands of start markers and no end marker costs one linear
  scan instead of one scan per marker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from typedocs.functions.text import strip

# English month names in upper case, January first; a month's number is its
# 1-based position in this list.
MONTHS_UPPER = [
    "JANUARY", "FEBRUARY", "MARCH", "APRIL", "MAY", "JUNE",
    "JULY", "AUGUST", "SEPTEMBER", "OCTOBER", "NOVEMBER", "DECEMBER",
]


def _guarded(flat: Column, guard: str | None) -> Column:
    """The document if it holds ``guard``, else null.

    The document is guarded, not the value found in it: Spark computes an
    expression once that is used twice, but not within a branch of a condition.
    """
    return flat if guard is None else F.when(flat.contains(guard), flat)


def first_match(flat: Column, pattern: str, guard: str | None = None) -> Column:
    """The first substring matching ``pattern``; null when there is none."""
    return F.regexp_substr(_guarded(flat, guard), F.lit(pattern))


def captured(flat: Column, pattern: str, group: int = 1, guard: str | None = None) -> Column:
    """Group ``group`` of the first match; for groups that cannot be empty.

    ``regexp_extract`` gives '' when nothing matches, so '' is read as null.
    """
    return F.nullif(F.regexp_extract(_guarded(flat, guard), pattern, group), F.lit(""))


def section(
    flat: Column,
    start: str,
    end: str,
    nearest_end: bool = False,
    flags: str = "s",
    guard: str | None = None,
) -> Column:
    """Stripped text between the first ``start`` marker and an ``end`` marker.

    ``start`` and ``end`` are regex fragments. With ``nearest_end`` the section
    stops at the first ``end`` after the start marker, otherwise at the last
    one in the document. The first start marker that has an end after it wins,
    which is always the first start marker of the document. No match is null;
    a matched empty section is ''. The pattern fits once at most, from the
    start of the document, and a list of matches tells '' from no match.
    """
    body = "(.*?)" if nearest_end else "(.*)"
    pattern = f"(?{flags})^(?>.*?{start}){body}{end}"
    return strip(F.get(F.regexp_extract_all(_guarded(flat, guard), F.lit(pattern), F.lit(1)), F.lit(0)))


def all_matches(flat: Column, pattern: str, group: int = 1) -> Column:
    """Group ``group`` of every non-overlapping match, in order; null, never [], when none."""
    return F.nullif(F.regexp_extract_all(flat, F.lit(pattern), F.lit(group)), F.array().cast("array<string>"))


def phrase_label(flat: Column, pattern: str, label: str, default: str) -> Column:
    """``label`` when the phrase occurs, ``default`` otherwise, null for a null document."""
    return F.when(flat.rlike(pattern), F.lit(label)).when(flat.isNotNull(), F.lit(default))


def _date_from_parts(year: Column, month: Column, day: Column) -> Column:
    text = F.concat_ws(
        "-", F.lpad(year.cast("string"), 4, "0"), F.lpad(month.cast("string"), 2, "0"),
        F.lpad(day.cast("string"), 2, "0"),
    )
    return F.try_to_date(text, "yyyy-MM-dd")


def _strict(value: Column, matched: Column, field: str, on_error: str) -> Column:
    """In strict mode a match that does not convert stops the job, naming the field."""
    if on_error == "null":
        return value
    if on_error != "fail":
        raise ValueError(f"on_error must be 'null' or 'fail', not {on_error!r}")
    return F.when(
        matched.isNotNull() & value.isNull(),
        F.raise_error(F.concat(F.lit(f"cannot convert {field}: "), matched)),
    ).otherwise(value)


def two_digit_year_date(
    flat: Column,
    pattern: str,
    pivot: int = 69,
    field: str = "date",
    on_error: str = "null",
    guard: str | None = None,
) -> Column:
    """Date written MM-DD-YY at the end of the match of ``pattern``.

    Years ``pivot``-99 are 19YY and 00-(pivot-1) are 20YY. An impossible date
    is null, or an error naming ``field`` with ``on_error="fail"``.
    """
    matched = first_match(flat, pattern, guard)
    mdy = F.substring(matched, -8, 8)
    yy = F.substring(mdy, 7, 2).cast("int")
    year = yy + F.when(yy >= pivot, 1900).otherwise(2000)
    value = _date_from_parts(year, F.substring(mdy, 1, 2), F.substring(mdy, 4, 2))
    return _strict(value, matched, field, on_error)


def numeric_date(flat: Column, pattern: str, pivot: int = 69) -> Column:
    """Date written MM-DD-YYYY or MM-DD-YY in group 1 of the first match; an
    impossible date is null. Two-digit years are read as in :func:`two_digit_year_date`."""
    mdy = captured(flat, pattern)
    year = F.substring(mdy, 7, 4).cast("int")
    full = F.when(F.length(mdy) == 10, year).when(year >= pivot, year + 1900).otherwise(year + 2000)
    return _date_from_parts(full, F.substring(mdy, 1, 2), F.substring(mdy, 4, 2))


def month_name_date(
    flat: Column,
    pattern: str,
    field: str = "date",
    on_error: str = "null",
) -> Column:
    """Date written ``MONTH D, YYYY`` (upper-case month name) matched by ``pattern``."""
    matched = first_match(flat, pattern)
    month_name = F.regexp_extract(matched, r"^[A-Z]+", 0)
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS_UPPER]), month_name)
    day = F.regexp_extract(matched, r"([0-9]{1,2}),", 1)
    year = F.substring(matched, -4, 4)
    value = _date_from_parts(year, month, day)
    return _strict(value, matched, field, on_error)


def money_range(flat: Column, pattern: str, amount: str, guard: str | None = "$") -> Column:
    """``struct(start, end)`` of a money range: the first and the last amount of
    the match of ``pattern``, thousands commas dropped; both null on no match."""
    matched = first_match(flat, pattern, guard)
    amounts = F.regexp_extract_all(matched, F.lit(amount), F.lit(1))
    return F.struct(
        _amount(F.get(amounts, 0)).alias("salary_start"),
        _amount(F.try_element_at(amounts, F.lit(-1))).alias("salary_end"),
    )


def _amount(text: Column) -> Column:
    return F.translate(text, ",", "").cast("double")
