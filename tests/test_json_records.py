"""JSON bulletin files parsed from a content column (all records are invented)."""

import datetime as dt

from typedocs.operators.extract import json_line_records
from typedocs.sources.json_records import explode_json_lines, explode_json_records


def _records(spark, contents):
    df = spark.createDataFrame(list(enumerate(contents)), "f int, content string")
    return explode_json_records(df, keep=["f"]).orderBy("f", "file_name").collect()


def test_object_array_lines_and_bad_files(spark):
    rows = _records(spark, [
        '{"file_name": "A", "classcode": 742, "start_date": "2019-01-02", "selection": ["Essay", "Test"]}',
        '[{"file_name": "B"}, {"file_name": "C", "salary_start": "5,000"}]',
        '{"file_name": "D"}\n{"file_name": "E"}',
        '{"file_name": "F", ',
        "[]",
        "not json",
        "",
        '{"file_name": "G", "start_date": "03/15/2019", "extra": 1, "experience_length": "Two"}',
    ])
    by_file = {}
    for r in rows:
        by_file.setdefault(r.f, []).append(r)
    a = by_file[0][0]
    assert (a.classcode, a.start_date, a.selection, a.corrupt) == ("742", dt.date(2019, 1, 2), '["Essay","Test"]', False)
    assert [(r.file_name, r.salary_start, r.corrupt) for r in by_file[1]] == [("B", None, True), ("C", None, True)]
    assert [(r.file_name, r.corrupt) for r in by_file[2]] == [("D", False)]
    assert [(r.file_name, r.corrupt) for r in by_file[3]] == [(None, True)]
    assert 4 not in by_file and 6 not in by_file
    assert [(r.file_name, r.corrupt) for r in by_file[5]] == [(None, True)]
    g = by_file[7][0]
    assert (g.file_name, g.start_date, g.experience_length, g.exp_type, g.corrupt) == ("G", None, "Two", None, True)


def test_lines_mode_reads_every_line(spark):
    content = '{"file_name": "A"}\r\n\n{"file_name": "B"}\n  "x": 1\n{"file_name": "C"} tail\n[{"file_name": "D"}]'
    df = spark.createDataFrame([("p", content)], "path string, content string")
    rows = explode_json_lines(df, keep=["path"]).orderBy("line").collect()
    assert [(r.line, r.file_name, r.corrupt) for r in rows] == [
        (1, "A", False), (3, "B", False), (4, None, True), (5, None, True), (6, "D", False),
    ]


def test_lines_that_hold_no_record_are_marked_without_parsing_them(spark):
    # Made-up lines, some deliberately broken, with the (file_name, corrupt) that each gives.
    bad = [(None, True)]
    made_up = {
        "null": bad, "12": bad, '"{}"': bad, "{": bad, "}": bad, "[1]": bad, "{} {}": bad, "[{}] x]": bad,
        '\ufeff{"file_name": "A"}': bad, '\u000b{"file_name": "A"}': bad, '{"file_name": "A"}\u00a0': bad,
        '{"file_name": "A"}\u000b': [("A", False)], ' {"file_name": "A"} \t\r': [("A", False)],
        "{}": [(None, False)], "[null]": [(None, False)], "[]": [], "\u00a0": [], "": [], None: [],
    }
    lines = explode_json_lines(spark.createDataFrame(list(enumerate(made_up)), "f int, content string"), keep=["f"])
    got = [(r.f, (r.file_name, r.corrupt)) for r in lines.collect()]
    assert sorted(got, key=repr) == sorted([(f, r) for f, rows in enumerate(made_up.values()) for r in rows], key=repr)
    plan = lines._jdf.queryExecution().optimizedPlan().toString()
    assert "StartsWith(" in plan and "ELSE !" not in plan and "from_json(!" not in plan


def test_equal_objects_in_one_line_are_all_kept(spark):
    line = '[{"file_name": "A"}, {"file_name": "A"}]'
    df = spark.createDataFrame(
        [("p", dt.datetime(2020, 1, 1), line), ("p", dt.datetime(2020, 1, 1), line)],
        "path string, landed_at timestamp, content string",
    )
    assert [r.file_name for r in json_line_records(df).collect()] == ["A", "A"]


def test_values_of_another_form_are_null_and_corrupt(spark):
    from typedocs.sources.json_records import explode_json_records

    made_up = [("start_date", v) for v in ("2019-3-5", "2019-03", "2019-03-15T10:00:00")] + [("salary_start", v) for v in ("18000", "NaN")]
    for field, value in made_up:
        row = explode_json_records(spark.createDataFrame([(f'{{"{field}": "{value}"}}',)], "content string")).first()
        assert row[field] is None and row.corrupt, (field, value)
