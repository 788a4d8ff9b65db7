"""Callers' own rules, repeated stream runs, merged postings and version history, on small invented bulletins."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from typedocs.functions.bulletin import PATTERNS, date_rule, extract_bulletin_fields, text_rule
from typedocs.operators import audit, postings
from typedocs.plans import jobs, maintenance
from typedocs.sources.json_records import value_sequence

LOG = "path string, landed_at timestamp, modified_at timestamp, size_bytes bigint, content "


def _day(n):
    return dt.datetime(2020, 1, n, 12, tzinfo=dt.timezone.utc)


def _bulletin(title, code="", salary=""):
    return f"{title}\nClass Code: {code}\nOpen Date:  01-05-20\n{salary}\n"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up logs: a bulletin revised twice, one file logged twice, a late file, and JSON records of the same posting."""
    root = str(tmp_path_factory.mktemp("tables"))
    pilot = _bulletin("PILOT", "0100", "$50,000 to $60,000")
    text = [
        ("in/a.txt", 1, 1, pilot), ("in/a.txt", 2, 2, pilot), ("in/a.txt", 3, 3, _bulletin("PILOT", "0100", "$70,000 to $80,000")),
        ("in/b.txt", 12, 12, _bulletin("Cook", "0200")), ("in/b.txt", 12, 12, _bulletin("Cook", "0200")),
        ("in/late.txt", 25, 1, _bulletin("CLERK", "0300")), ("in/none.txt", 12, 12, _bulletin("NO CODE")),
        ("in/_hidden.txt", 12, 12, _bulletin("HIDDEN", "0400")),
    ]
    rows = [(p, _day(a), _day(m), len(t), bytearray(t.encode())) for p, a, m, t in text]
    spark.createDataFrame(rows, LOG + "binary").coalesce(1).write.parquet(f"{root}/bulletin_files.parquet")
    record = {"file_name": " pilot ", "classcode": "0100", "start_date": "2020-01-05", "duties": "Steers"}
    files = [("in/r.json", json.dumps([record, record])), ("in/bad.json", '{"classcode": "05')]
    rows = [(p, _day(4), _day(4), len(t), t) for p, t in files]
    spark.createDataFrame(rows, LOG + "string").coalesce(1).write.parquet(f"{root}/bulletin_json_files.parquet")
    landed = "file_name string, start_date date, end_date date, salary_start double, salary_end double, classcode string, req string, notes string, duties string, selection string, experience_length string, education_length string, application_location string"
    row = ("cook", dt.date(2020, 1, 5), None, None, None, "0200", *[None] * 7)
    spark.createDataFrame([row, row], landed).write.parquet(f"{root}/landed_bulletins.parquet")
    return root


def test_streams_append_once(spark, tables, scratch):
    keys = jobs._streams(spark, tables).taken_keys("text")
    for _ in range(2):
        table = jobs.appended(jobs._text_stream(spark, tables, keys), f"{scratch}/out", f"{scratch}/checkpoint")
        assert sorted(r.file_name for r in table.collect()) == ["Cook", "NO CODE", "PILOT"]


JSON_RECORDS = [(" pilot ", "0100", None, "Steers")] * 2 + [(None, None, None, None)]


def _values(table, *extra):
    return sorted((tuple(r[c] for c in (*extra, "file_name", "classcode", "salary_start", "duties")) for r in table.collect()), key=repr)


def test_streams_merge_every_record_once(spark, tables):
    want = [("PILOT", "0100", 50000.0, None), ("Cook", "0200", None, None), ("NO CODE", None, None, None), *JSON_RECORDS]
    for job in (jobs.union_sources, jobs.bulletin_stream_ingest):
        assert _values(job(spark, tables)) == sorted(want, key=repr)


def test_folders_as_they_stand_give_every_record(spark, tables):
    text = {"in/a.txt": ("PILOT", "0100", 70000.0, None), "in/b.txt": ("Cook", "0200", None, None), "in/late.txt": ("CLERK", "0300", None, None), "in/none.txt": ("NO CODE", None, None, None)}
    assert _values(jobs.bulletin_backfill(spark, tables)) == sorted([*text.values(), *JSON_RECORDS], key=repr)
    want = [("text", path, *values) for path, values in text.items()] + [("json", path, *values) for path, values in zip(["in/r.json", "in/r.json", "in/bad.json"], JSON_RECORDS, strict=True)]
    assert _values(jobs.conform_schema(spark, tables), "branch", "path") == sorted(want, key=repr)


def test_quarantine_and_what_flows_on(spark, tables):
    assert [tuple(r) for r in jobs.json_corrupt_quarantine(spark, tables).collect()] == [("in/bad.json", '{"classcode": "05', 1)]


def test_dates_that_do_not_exist_and_bulletin_marks(spark):
    # Made-up documents: two impossible dates, a good bulletin, and a memo.
    docs = ["X\nOpen Date:  02-30-20\nFEBRUARY 31, 2020", _bulletin("PILOT", "0100", "$50,000 to $60,000") + "DUTIES: Flies. REQUIRED", "Memo about parking"]
    log = spark.createDataFrame([(f"{k}.txt", _day(1), _day(1), len(d), bytearray(d.encode())) for k, d in enumerate(docs)], LOG + "binary")
    errors = audit.date_conversion_errors(log.unionAll(log)).collect()
    assert sorted((r.path, r.field) for r in errors) == [("0.txt", "end_date"), ("0.txt", "start_date")]
    marks = {r.path: (r.signals, r.is_bulletin) for r in audit.bulletin_signals(log).collect()}
    assert marks == {"0.txt": (0, False), "1.txt": (4, True), "2.txt": (0, False)}


def test_missed_files(spark, tables):
    got = {(r.folder, r.path, r.reason, r.salary_start) for r in jobs.missed_file_recovery(spark, tables).collect()}
    assert got == {("text", "in/a.txt", "rewritten", 70000.0), ("text", "in/late.txt", "late", None)}


def test_postings_merge_both_folders(spark, tables):
    got = {r.classcode: r for r in jobs.posting_master_table(spark, tables).collect()}
    assert set(got) == {"0100", "0200", "0300"}
    pilot = got["0100"]
    assert (pilot.title, pilot.salary_start, pilot.duties, pilot.text_records, pilot.json_records) == ("PILOT", 70000.0, "Steers", 1, 2)


def test_postings_are_merged_from_records_extracted_once(spark, tables):
    read = jobs.posting_master_table(spark, tables).inputFiles()
    assert read and not any("bulletin_files.parquet" in f or "bulletin_json_files.parquet" in f for f in read)
    # The made-up bulletin without a class code, and the JSON file that is cut off.
    apart = spark.table(jobs.WITHOUT_POSTING).select("folder", "path", "title", "classcode").collect()
    assert sorted(map(tuple, apart)) == [("json", "in/bad.json", None, None), ("text", "in/none.txt", "NO CODE", None)]


def test_more_files_are_merged_in_more_tasks(spark, tables):
    records = postings.with_title(*jobs._current_branches(spark, tables)).where(postings.HAS_KEY)
    merged = postings.merged(records, files=20 * postings.TASK_FILES)
    assert merged.rdd.getNumPartitions() == 20
    assert {r.classcode for r in merged.collect()} == {"0100", "0200", "0300"}


def test_postings_missing_from_the_landed_table(spark, tables):
    got = {(r.title, tuple(r.paths)) for r in jobs.landed_completeness_check(spark, tables).collect()}
    assert got == {("PILOT", ("in/a.txt", "in/r.json")), ("CLERK", ("in/late.txt",))}


def test_version_history(spark, tables):
    rows = jobs.bulletin_version_history(spark, tables).where("path = 'in/a.txt'").orderBy("valid_from")
    got = rows.select(F.dayofmonth("valid_from"), F.dayofmonth("valid_to"), "versions", "salary_start").collect()
    assert [tuple(r) for r in got] == [(1, 3, 2, 50000.0), (3, None, 1, 70000.0)]


def test_chain_summary_adds_up(spark, tables):
    rows = jobs.repost_chain_summary(spark, tables).collect()
    assert {r.title: r.files for r in rows} == {"PILOT": 1, "COOK": 1, "CLERK": 1, "NO CODE": 1}
    assert all(r.chain_size == r.chain_titles == 1 for r in rows)


def test_rule_change_counts_every_document(spark, tables):
    rows = jobs.rule_change_impact(spark, tables, {"classcode": text_rule("Class Code: (01[0-9]+)"), "new": text_rule("(COOK|Cook)")})
    got = {r.field: tuple(r)[1:] for r in rows.collect()}
    assert got["classcode"] == (4, 0, 3, 0)
    assert got["new"] == (6, 1, 0, 0)
    assert len(got) == 15 and all(sum(counts) == 7 for counts in got.values())


def test_own_patterns_and_rules(spark):
    doc = "BAKER\nJob Code: 77\nTASKS: Bakes bread. REQUIRED\nclosed 02-30-2020, then 03-01-2020"
    df = spark.createDataFrame([(doc,)], "value string")
    own = {"closed": date_rule("then ([0-9]{2}-[0-9]{2}-[0-9]{4})"), "never": date_rule("closed ([0-9]{2}-[0-9]{2}-[0-9]{4})")}
    patterns = {"classcode": "Job Code: ([0-9]+)", "duties_start": "TASKS:"}
    row = extract_bulletin_fields(df, patterns=patterns, own_rules=own).first()
    assert (row.classcode, row.duties, row.closed, row.never) == ("77", "Bakes bread.", dt.date(2020, 3, 1), None)
    assert set(patterns) <= set(PATTERNS)


@pytest.mark.parametrize("text,count", [
    ('{"a":1} {"a":2}', 2), ('{\n "a": 1\n}\n{\n "a": 2\n}\n', 2), ('{"a": "x } { \\" y" , "b" : [ 1 , 2 ] }', 1),
    ('{"a":1}] junk', None), ('{"a":1}}', None), ('{"a":1},{"a":2}', None), ('[{"a":1} {"b":2}] {}', None), ("", None), (None, None),
    ('{"a":"' + "x y " * 50_000 + '"} [1, 2 ]', 2),
])
def test_json_values_of_a_text(spark, text, count):
    got = spark.createDataFrame([(text,)], "t string").select(value_sequence(F.col("t")).alias("v")).first().v
    assert (got and len(got)) == count


def test_other_sessions_see_the_new_version(spark, scratch):
    maintenance.replace_table(spark, "t_shared", spark.range(2), f"{scratch}/t")
    maintenance.replace_table(spark, "t_shared", spark.range(5), f"{scratch}/t")
    assert spark.newSession().table("t_shared").count() == 5
