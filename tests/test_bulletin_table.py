"""Bulletin-table analytics against their reference SQL, run in DuckDB."""

import datetime as dt
import glob
import os

import duckdb
import pytest

from typedocs.operators import approx, audit, bulletin_table
from typedocs.operators import bulletin_table_sql as sql
from typedocs.sources.landing import read_table

CASES = [
    (bulletin_table.exact_duplicates, sql.EXACT_DUPLICATES_SQL),
    (bulletin_table.latest_by_class_code, sql.LATEST_BY_CLASS_CODE_SQL),
    (bulletin_table.open_on, sql.OPEN_ON_DATE_SQL),
    (bulletin_table.salary_band_by_class, sql.SALARY_BAND_SQL),
    (bulletin_table.experience_education_matrix, sql.EXPERIENCE_EDUCATION_SQL),
    (bulletin_table.application_channel_share, sql.CHANNEL_SHARE_SQL),
    (bulletin_table.openings_by_month, sql.OPENINGS_BY_MONTH_SQL),
    (bulletin_table.date_salary_sanity, sql.SANITY_SQL),
    (bulletin_table.missing_field_report, sql.MISSING_FIELDS_SQL),
    (bulletin_table.title_groups, sql.TITLE_GROUPS_SQL),
    (bulletin_table.class_code_title_conflicts, sql.TITLE_CONFLICTS_SQL),
    (bulletin_table.top_titles, sql.TOP_TITLES_SQL),
    (bulletin_table.duties_search, sql.DUTIES_SEARCH_SQL),
    (approx.frequent_class_codes, sql.FREQUENT_CODES_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for p in glob.glob(f"{folder}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(p)[:-8]} AS SELECT * FROM read_parquet('{p}')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    return folder, _duck(folder)


@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tables, job, reference):
    folder, con = tables
    got = _rows(job(read_table(spark, folder, "landed_bulletins")).collect())
    assert got == _rows(con.execute(reference).fetchall())


def test_rewritten_files_match_sql(spark, tables):
    folder, con = tables
    got = audit.rewritten_files(read_table(spark, folder, "bulletin_files"), read_table(spark, folder, "bulletin_json_files"))
    assert _rows(got.collect()) == _rows(con.execute(sql.REWRITTEN_FILES_SQL).fetchall())


def test_landing_delays_match_sql(spark, tables):
    folder, con = tables
    got = audit.landing_delays(read_table(spark, folder, "bulletin_files"), read_table(spark, folder, "bulletin_json_files"))
    assert _rows(got.collect()) == _rows(con.execute(sql.LANDING_DELAYS_SQL).fetchall())


def test_quantiles_within_rank_error(spark, tables):
    folder, con = tables
    values = sorted(v for (v,) in con.execute(
        "SELECT salary_start FROM landed_bulletins WHERE salary_start IS NOT NULL").fetchall())
    n = len(values)
    for p, v in approx.salary_quantiles(read_table(spark, folder, "landed_bulletins")).collect():
        below = sum(1 for x in values if x < v)
        at_or_below = sum(1 for x in values if x <= v)
        assert v in values
        assert below <= (p + 0.01) * n and at_or_below >= (p - 0.01) * n


def test_distinct_titles_close_to_exact(spark, tables):
    folder, con = tables
    exact = dict(con.execute(
        f"SELECT year(start_date), count(DISTINCT {sql.NORMAL_TITLE_SQL}) FROM landed_bulletins "
        "WHERE file_name IS NOT NULL AND start_date IS NOT NULL GROUP BY 1").fetchall())
    got = dict(approx.distinct_titles_by_year(read_table(spark, folder, "landed_bulletins")).collect())
    assert got.keys() == exact.keys()
    for year, n in exact.items():
        assert got[year] == n if n < 100 else abs(got[year] - n) <= 0.05 * n


def test_selection_methods_count_repeats(spark):
    df = spark.createDataFrame(
        [("[Essay, Essay, Interview]",), ("[]",), ("",), (None,), ("[ Test ]",)], "selection string"
    )
    got = sorted(tuple(r) for r in bulletin_table.selection_method_counts(df).collect())
    assert got == [("Essay", 2, 1), ("Interview", 1, 1), ("Test", 1, 1)]
