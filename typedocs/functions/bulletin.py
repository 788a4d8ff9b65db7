"""The job-bulletin rule set.

A bulletin is a plain-text document: a title line, then labelled sections
(``Class Code:``, ``Open Date:``, a salary line, ``NOTES:``, ``DUTIES:``,
a requirements heading, ``PROCESS NOTES``, a deadline and a selection list
with dot leaders). :func:`bulletin_rules` maps each output field to a Column
rule; :func:`extract_bulletin_fields` applies them all in one projection.

Patterns are Java regexes. ``(?U)`` makes ``\\s`` match every Unicode white
space character, the no-break space included. They are kept as module data so
a caller can pass a changed copy to :func:`bulletin_rules`.
"""

from __future__ import annotations

from collections import OrderedDict
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from typedocs.functions import rules
from typedocs.functions.text import col_of, first_line, flatten, flatten_lf_join

# One amount of money: '$', 1-3 digits and every ',ddd' group that follows.
USD = r"\$([0-9]{1,3}(?:,[0-9]{3})++)"
# Count words for years, in the case they must be written in.
COUNT = "One|Two|Three|Four|Five|Six|Seven|Eight|Nine|Ten|one|two|three|four|five"
# Look-aheads that change no match but let the scan skip most positions
# without trying every alternative: a count word (3 to 5 letters) followed by
# a separator and "year", and the first letter of an upper-case month name.
COUNT_START = r"(?=[OTFSENotf][a-z]{2,4}[-\s]year)"
MONTH_START = "(?=[ADFJMNOS][A-Z]{2})"

# The patterns of the bulletin rule set, by output field.
PATTERNS = {
    "classcode": r"(?U)Class Code:\s+([0-9]+)",
    "start_date": r"(?U)Open [Dd]ate: \s+[0-9]{2}-[0-9]{2}-[0-9]{2}",
    "end_date": (
        rf"(?U){MONTH_START}(?:JANUARY|FEBRUARY|MARCH|APRIL|MAY|JUNE|JULY|AUGUST|SEPTEMBER|OCTOBER"
        r"|NOVEMBER|DECEMBER)\s[0-9]{1,2},\s[0-9]{4}"
    ),
    "salary": (
        rf"(?U){USD}[^$]{{1,40}}?to[^$]{{1,40}}?{USD}"
        rf"(?:\s+and\s+{USD}\s+to\s+{USD})?"
    ),
    "req_start": r"REQUIREMENTS?/\s?MINIMUM QUALIFICATIONS?",
    "req_end": "PROCESS NOTES",
    "notes_start": "NOTES?:",
    "notes_end": "DUTIES",
    "duties_start": "DUTIES:",
    "duties_end": "REQ[A-Z]",
    "selection": r"(?U)([A-Z][a-z]+)\s\.\s",
    "experience_length": rf"(?U){COUNT_START}({COUNT})\syears?\sof\sfull[-\s]time",
    "education_length": rf"(?U){COUNT_START}({COUNT})[-\s]years?\s(?:college|university)",
    "application_location": r"(?iu)applications? will only be accepted on-?line",
}

# A caller's own rule: the flattened document column -> the field's value.
Rule = Callable[[Column], Column]


def text_rule(pattern: str) -> Rule:
    """Group 1 of the first match of ``pattern``, as text."""
    return lambda flat: rules.captured(flat, pattern)


def date_rule(pattern: str) -> Rule:
    """Group 1 of the first match of ``pattern``, a date written MM-DD-YY or MM-DD-YYYY."""
    return lambda flat: rules.numeric_date(flat, pattern)


# Rules for bulletins typed less carefully: labels in any case, four-digit
# years, and the date of a revision.
LENIENT_RULES: dict[str, Rule] = {
    "classcode": text_rule(r"(?i)Class Code:(?U:\s*)([0-9]+)"),
    "start_date": date_rule(r"(?i)Open Date:(?U:\s+)([0-9]{2}-[0-9]{2}-(?:[0-9]{4}|[0-9]{2}))"),
    "revised_date": date_rule(r"REVISED(?U:\s)([0-9]{2}-[0-9]{2}-[0-9]{2})"),
}

ONLINE = "Online"
MAIL_OR_IN_PERSON = "Mail or In Person"

# The fields of the extraction, in output order (position is not in the record).
FIELD_ORDER = [
    "file_name", "position", "classcode", "start_date", "end_date", "salary_start",
    "salary_end", "req", "notes", "duties", "selection", "experience_length",
    "education_length", "application_location",
]


def bulletin_rules(
    doc: Column | str,
    on_error: str = "null",
    join_lf: bool = False,
    patterns: dict[str, str] | None = None,
    flat: Column | None = None,
) -> "OrderedDict[str, Column]":
    """The bulletin rule set applied to the document column ``doc``.

    Returns output name -> Column, in output order. ``file_name`` and
    ``position`` read the raw document; all other rules read the flattened
    one. ``on_error="fail"`` makes an impossible opening or closing date stop
    the job with the field's name instead of giving null. ``join_lf=True``
    flattens by the older rule that deletes line feeds.
    """
    p = dict(PATTERNS, **(patterns or {}))
    # A guard is a text that every match of the bundled pattern holds; another pattern has none.
    guard = lambda field, text: None if p[field] != PATTERNS[field] else text
    raw = col_of(doc)
    if flat is None:
        flat = flatten_lf_join(raw) if join_lf else flatten(raw)
    salary = rules.money_range(flat, p["salary"], USD, guard=guard("salary", "$"))
    out: OrderedDict[str, Column] = OrderedDict()
    out["file_name"] = first_line(raw)
    out["position"] = first_line(raw)
    out["classcode"] = rules.captured(flat, p["classcode"], 1, guard=guard("classcode", "Class Code:"))
    out["start_date"] = rules.two_digit_year_date(
        flat, p["start_date"], field="start_date", on_error=on_error, guard=guard("start_date", "ate: ")
    )
    out["end_date"] = rules.month_name_date(flat, p["end_date"], field="end_date", on_error=on_error)
    out["salary_start"] = salary["salary_start"]
    out["salary_end"] = salary["salary_end"]
    out["req"] = rules.section(flat, p["req_start"], p["req_end"], flags="sU", guard=guard("req_end", "PROCESS NOTES"))
    out["notes"] = rules.section(flat, p["notes_start"], p["notes_end"], flags="siu")
    out["duties"] = rules.section(flat, p["duties_start"], p["duties_end"], nearest_end=True, guard=guard("duties_start", "DUTIES:"))
    out["selection"] = rules.all_matches(flat, p["selection"], 1)
    out["experience_length"] = rules.captured(flat, p["experience_length"], 1, guard=guard("experience_length", "full"))
    out["education_length"] = rules.captured(flat, p["education_length"], 1, guard=guard("education_length", "year"))
    out["application_location"] = rules.phrase_label(
        flat, p["application_location"], ONLINE, MAIL_OR_IN_PERSON
    )
    return out


def extract_bulletin_fields(
    df,
    doc: str = "value",
    fields: list[str] | None = None,
    on_error: str = "null",
    join_lf: bool = False,
    patterns: dict[str, str] | None = None,
    own_rules: Mapping[str, Rule] | None = None,
):
    """Add the bulletin fields (all, or ``fields``) to ``df`` in one projection.

    ``patterns`` replaces entries of ``PATTERNS``. ``own_rules`` replaces whole
    rules by field name; a new name adds a field after the bundled ones.

    Works on batch and streaming DataFrames alike; it adds no shuffle. The
    flattened document is computed once, in its own column, and dropped.
    """
    flat_doc = flatten_lf_join(doc) if join_lf else flatten(doc)
    staged = df.withColumn("_flat", flat_doc)
    all_rules = bulletin_rules(doc, on_error=on_error, flat=F.col("_flat"), patterns=patterns)
    all_rules.update({name: rule(F.col("_flat")) for name, rule in (own_rules or {}).items()})
    wanted = fields or list(all_rules)
    return staged.withColumns({name: all_rules[name] for name in wanted}).drop("_flat")


def selection_text(selection: Column | str) -> Column:
    """Selection list written as text, ``[Essay, Interview]``; null stays null."""
    s = col_of(selection)
    return F.when(s.isNotNull(), F.concat(F.lit("["), F.array_join(s, ", "), F.lit("]")))


def date_errors(doc: Column | str) -> Column:
    """Names of the date fields whose pattern matched but whose value is not a
    real date, as an array (empty when none); strict mode's checks as data."""
    flat = flatten(col_of(doc))
    checks = []
    for field, reader in (
        ("start_date", lambda: rules.two_digit_year_date(flat, PATTERNS["start_date"], guard="ate: ")),
        ("end_date", lambda: rules.month_name_date(flat, PATTERNS["end_date"])),
    ):
        pattern = PATTERNS[field]
        matched = rules.first_match(flat, pattern)
        checks.append(F.when(matched.isNotNull() & reader().isNull(), F.lit(field)))
    return F.filter(F.array(*checks), lambda x: x.isNotNull())
