"""The bulletin rule set on hand-written documents (all text below is invented)."""

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from typedocs.functions.bulletin import bulletin_rules, extract_bulletin_fields, selection_text
from typedocs.functions.text import flatten, flatten_lf_join

GOLDEN_LINES = [
    "HARBOR DATA ANALYST",
    "Class Code:   0742",
    "Open Date:  09-20-19",
    "ANNUAL SALARY",
    "$61,200 to $84,500 and $70,100 to $96,300",
    "NOTES:",
    "Night shifts pay more.",
    "DUTIES:",
    "Keeps the berth records.",
    "REQUIREMENTS/MINIMUM QUALIFICATIONS",
    "Two years of full-time work and a four-year college degree.",
    "PROCESS NOTES",
    "Applications will only be accepted on-line.",
    "Apply by OCTOBER 3, 2019.",
    "Essay . . . 40%",
    "Interview . . . 60%",
]

GOLDEN = {
    "file_name": "HARBOR DATA ANALYST",
    "position": "HARBOR DATA ANALYST",
    "classcode": "0742",
    "start_date": dt.date(2019, 9, 20),
    "end_date": dt.date(2019, 10, 3),
    "salary_start": 61200.0,
    "salary_end": 96300.0,
    "req": "Two years of full-time work and a four-year college degree.",
    "notes": "Night shifts pay more.",
    "duties": "Keeps the berth records.",
    "selection": ["Essay", "Interview"],
    "experience_length": "Two",
    "education_length": "four",
    "application_location": "Online",
}

# [output column, whole document, expected value]
CASES = [
    ["file_name", "\r\n\t CLERK \r\nbody", "CLERK"],
    ["file_name", "\ufeffCLERK\nbody", "CLERK"],
    ["file_name", " \n ", ""],
    ["file_name", None, None],
    ["classcode", "Class Code: 0012\n5 openings", "0012"],
    ["classcode", "Class Code:\u00a077", "77"],
    ["classcode", "Class Code:77", None],
    ["classcode", "Class code: 12", None],
    ["start_date", "Open date:  01-02-69", "1969-01-02"],
    ["start_date", "Open Date:  01-02-68", "2068-01-02"],
    ["start_date", "Open Date: 01-02-19", None],
    ["start_date", "Open Date:  03-15-2019", "2020-03-15"],
    ["start_date", "Open Date:  13-45-19", None],
    ["end_date", "MAY\t5, 2020 or JUNE 6, 2020", "2020-05-05"],
    ["end_date", "May 5, 2020", None],
    ["end_date", "FEBRUARY 30, 2020", None],
    ["salary_start", "$1,200,000.75 to $1,300,000", 1200000.0],
    ["salary_end", "$40,000 to $50,000. Bonus of up to $1,000", 50000.0],
    ["salary_end", "$40,000 to $50,000 and $55,000 to $65,000", 65000.0],
    ["salary_end", "$40,000 to $50,000; $55,000 to $65,000", 50000.0],
    ["salary_start", "$40,000 flat rate. Staff who move house for this position may claim up to $2,000", None],
    ["salary_start", "$25 to $30 an hour", None],
    ["req", "REQUIREMENT/ MINIMUM QUALIFICATION a PROCESS NOTES b PROCESS NOTES", "a PROCESS NOTES b"],
    ["req", "REQUIREMENTS a PROCESS NOTES", None],
    ["notes", "Note: a DUTIES: other duties apply", "a DUTIES: other"],
    ["notes", "NOTES: a", None],
    ["duties", "DUTIES: a REQUIRED b REQUIREMENTS", "a"],
    ["duties", "DUTIES: REQUIREMENTS", ""],
    ["duties", "DUTIES a REQUIREMENTS", None],
    ["selection", "Written Test . . Essay . . Oral Test . . ", "[Test, Essay, Test]"],
    ["selection", "Essay... 100%", None],
    ["experience_length", "one year of full time work", "one"],
    ["experience_length", "Six years of full-time work", "Six"],
    ["experience_length", "six years of full-time work", None],
    ["experience_length", "Twenty-five years of full-time work", "five"],
    ["education_length", "Two years university study", "Two"],
    ["education_length", "two years of college", None],
    ["application_location", "APPLICATION WILL ONLY BE\nACCEPTED ONLINE", "Online"],
    ["application_location", "", "Mail or In Person"],
    ["application_location", None, None],
]


def _plain(v):
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, list):
        return "[" + ", ".join(v) + "]"
    return v


@pytest.mark.parametrize("sep", ["\r\n", "\n"])
def test_golden_bulletin(spark, sep):
    df = spark.createDataFrame([(sep.join(GOLDEN_LINES),)], "value string")
    row = extract_bulletin_fields(df, "value").first().asDict()
    assert {k: row[k] for k in GOLDEN} == GOLDEN


def test_operator_cases(spark):
    df = spark.createDataFrame([(i, c[1]) for i, c in enumerate(CASES)], "i int, doc string")
    rules = bulletin_rules("doc")
    rows = df.select("i", *[c.alias(n) for n, c in rules.items()]).orderBy("i").collect()
    got = [_plain(r[c[0]]) for c, r in zip(CASES, rows)]
    assert got == [c[2] for c in CASES]


def test_flatten_rules(spark):
    df = spark.createDataFrame([("a\r\nb\nc\rd",)], "v string")
    row = df.select(flatten("v").alias("f"), flatten_lf_join("v").alias("j")).first()
    assert row.f == "a b c d"
    assert row.j == "a bc d"


@pytest.mark.parametrize("doc", ["Open Date:  13-45-19", "Apply by FEBRUARY 30, 2020."])
def test_strict_mode_names_the_field(spark, doc):
    df = spark.createDataFrame([(doc,)], "value string")
    out = extract_bulletin_fields(df, "value", ["start_date", "end_date"], on_error="fail")
    with pytest.raises(PySparkException) as err:
        out.collect()
    field = "start_date" if "Open" in doc else "end_date"
    assert field in str(err.value)


def test_many_note_markers_stay_linear(spark):
    doc = "TITLE\n" + "NOTE: again\n" * 20000
    df = spark.createDataFrame([(doc,)], "value string")
    row = extract_bulletin_fields(df, "value", ["notes", "duties", "req"]).first()
    assert row.notes is None and row.duties is None and row.req is None


def test_selection_text(spark):
    df = spark.createDataFrame([(["Essay", "Interview"],), (None,)], "s array<string>")
    assert [r[0] for r in df.select(selection_text("s")).collect()] == ["[Essay, Interview]", None]


def test_plan_has_no_python_and_no_shuffle(spark):
    df = spark.createDataFrame([("x",)], "value string")
    plan = extract_bulletin_fields(df, "value")._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "Exchange"):
        assert node not in plan


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(max_size=400), min_size=1, max_size=8))
def test_any_text_never_fails_and_keeps_rows(spark, docs):
    df = spark.createDataFrame([(d,) for d in docs], "value string")
    assert extract_bulletin_fields(df, "value").count() == len(docs)


def test_overridden_patterns_need_none_of_the_bundled_texts(spark):
    from typedocs.functions.bulletin import bulletin_rules

    doc = spark.createDataFrame([("CLERK\nJob Code: 4321\n",)], "value string")
    fields = bulletin_rules("value", patterns={"classcode": r"Job Code:\s+([0-9]{4})"})
    assert doc.select(fields["classcode"].alias("code")).first().code == "4321"


def test_each_pattern_runs_once_per_document(spark):
    fields = {"classcode": "Class Code:\\s", "req": "PROCESS NOTES", "notes": "NOTES?:", "duties": "REQ[A-Z]", "selection": "[A-Z][a-z]+", "experience_length": "full[-\\s]time"}
    docs = [None, "", "DUTIES: REQUIRED", "DUTIES: none end", "full year Class Code: x"]
    df = spark.createDataFrame([(d,) for d in docs], "value string")
    for field, part in fields.items():
        plan = extract_bulletin_fields(df, fields=[field]).select(field)._jdf.queryExecution().optimizedPlan().toString()
        assert sum(part in call for call in plan.split("regexp_extract")[1:]) == 1, field
    rows = extract_bulletin_fields(df, fields=[*fields]).select(*fields).collect()
    assert [tuple(r) for r in rows] == [(None,) * 6] * 2 + [(None, None, None, "", None, None)] + [(None,) * 6] * 2
