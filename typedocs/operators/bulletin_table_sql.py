"""Reference SQL (DuckDB dialect) for the bulletin-table analytics.

Each constant states, over a view ``landed_bulletins`` (and, for the file
report, ``bulletin_files`` and ``bulletin_json_files``), what the job of the
same name in :mod:`typedocs.operators.bulletin_table` or
:mod:`typedocs.operators.audit` returns. The tests run both and compare.
"""

from __future__ import annotations

from typedocs.sources.schemas import RECORD_FIELDS

_COLS = ", ".join(n for n, _ in RECORD_FIELDS)
# White space stripped from titles (Unicode White_Space and U+FEFF), as a RE2 class.
_WS = r"[\t\n\x0b\x0c\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{feff}]"
_INNER_WS = r"[\t\n\x0b\x0c\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"
NORMAL_TITLE_SQL = (
    f"upper(regexp_replace(regexp_replace(file_name, '^{_WS}+|{_WS}+$', '', 'g'), '{_INNER_WS}', ' ', 'g'))"
)

EXACT_DUPLICATES_SQL = f"SELECT {_COLS}, count(*) AS copies FROM landed_bulletins GROUP BY ALL"

LATEST_BY_CLASS_CODE_SQL = """
SELECT classcode, file_name, start_date, end_date, salary_start, salary_end, postings FROM (
  SELECT *, count(*) OVER (PARTITION BY classcode) AS postings,
         row_number() OVER (PARTITION BY classcode ORDER BY start_date DESC NULLS LAST,
           end_date DESC NULLS LAST, salary_end DESC NULLS LAST, salary_start ASC NULLS LAST,
           file_name ASC NULLS LAST) AS rn
  FROM landed_bulletins WHERE classcode IS NOT NULL) WHERE rn = 1
"""

OPEN_ON_DATE_SQL = f"""
SELECT {_COLS} FROM landed_bulletins
WHERE start_date <= DATE '2019-06-01' AND DATE '2019-06-01' <= end_date
"""

SALARY_BAND_SQL = """
SELECT classcode, count(*) AS postings,
       count(*) FILTER (WHERE salary_start IS NOT NULL AND salary_end IS NOT NULL) AS with_salary,
       min(salary_start) AS min_start, max(salary_end) AS max_end,
       avg(CASE WHEN salary_start IS NOT NULL AND salary_end IS NOT NULL
                THEN (salary_start + salary_end) / 2 END) AS avg_mid
FROM landed_bulletins WHERE classcode IS NOT NULL GROUP BY classcode
"""

EXPERIENCE_EDUCATION_SQL = """
SELECT experience_length, education_length, count(*) AS bulletins
FROM landed_bulletins GROUP BY ALL
"""

CHANNEL_SHARE_SQL = """
SELECT CAST(date_trunc('month', start_date) AS DATE) AS month,
       count(*) FILTER (WHERE application_location = 'Online') AS online,
       count(*) FILTER (WHERE application_location = 'Mail or In Person') AS mail,
       count(*) FILTER (WHERE application_location IS NULL
                        OR application_location NOT IN ('Online', 'Mail or In Person')) AS other,
       CASE WHEN count(*) FILTER (WHERE application_location IN ('Online', 'Mail or In Person')) > 0
            THEN count(*) FILTER (WHERE application_location = 'Online') * 1.0
                 / count(*) FILTER (WHERE application_location IN ('Online', 'Mail or In Person')) END
         AS online_share
FROM landed_bulletins GROUP BY 1
"""

OPENINGS_BY_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', start_date) AS DATE) AS month, count(*) AS bulletins,
       count(DISTINCT classcode) AS codes, count(DISTINCT {NORMAL_TITLE_SQL}) AS titles
FROM landed_bulletins WHERE start_date IS NOT NULL GROUP BY 1
"""

SANITY_SQL = f"""
SELECT {_COLS}, 'end_before_start' AS rule FROM landed_bulletins WHERE end_date < start_date
UNION ALL
SELECT {_COLS}, 'salary_inverted' FROM landed_bulletins WHERE salary_end < salary_start
UNION ALL
SELECT {_COLS}, 'salary_half' FROM landed_bulletins WHERE (salary_start IS NULL) <> (salary_end IS NULL)
"""

MISSING_FIELDS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS column_name, count(*) AS total, count(*) FILTER (WHERE {n} IS NULL) AS nulls, "
    + (
        f"count(*) FILTER (WHERE {n} IS NOT NULL AND regexp_matches({n}, '^{_WS}*$')) AS blanks, "
        if t.typeName() == "string" else "CAST(0 AS BIGINT) AS blanks, "
    )
    + f"CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE {n} IS NULL) * 1.0 / count(*) END AS null_share "
    f"FROM landed_bulletins"
    for n, t in RECORD_FIELDS
)

TITLE_GROUPS_SQL = f"""
SELECT {NORMAL_TITLE_SQL} AS title, count(*) AS bulletins, count(DISTINCT file_name) AS spellings,
       count(DISTINCT classcode) AS codes
FROM landed_bulletins WHERE file_name IS NOT NULL GROUP BY 1
"""

TITLE_CONFLICTS_SQL = f"""
SELECT classcode, list(DISTINCT title ORDER BY title) AS titles, count(DISTINCT title) AS n_titles,
       count(*) AS bulletins
FROM (SELECT classcode, {NORMAL_TITLE_SQL} AS title FROM landed_bulletins
      WHERE file_name IS NOT NULL AND classcode IS NOT NULL)
GROUP BY classcode HAVING count(DISTINCT title) >= 2
"""

TOP_TITLES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY bulletins DESC, title) AS INTEGER) AS rank, title, bulletins
FROM (SELECT {NORMAL_TITLE_SQL} AS title, count(*) AS bulletins
      FROM landed_bulletins WHERE file_name IS NOT NULL GROUP BY 1)
ORDER BY bulletins DESC, title LIMIT 10
"""

DUTIES_SEARCH_SQL = """
SELECT file_name, classcode, duties FROM landed_bulletins
WHERE contains(lower(duties), lower('inspection'))
"""

FREQUENT_CODES_SQL = """
SELECT classcode, count(*) AS approx_count FROM landed_bulletins WHERE classcode IS NOT NULL
GROUP BY classcode
HAVING count(*) >= 0.01 * (SELECT count(*) FROM landed_bulletins WHERE classcode IS NOT NULL)
"""

REWRITTEN_FILES_SQL = """
SELECT folder, path, count(DISTINCT landed_at) AS versions, min(landed_at) AS first_landed,
       max(landed_at) AS last_landed, count(DISTINCT content) > 1 AS changed
FROM (SELECT 'text' AS folder, path, landed_at, CAST(content AS BLOB) AS content FROM bulletin_files
      UNION ALL
      SELECT 'json', path, landed_at, CAST(content AS BLOB) FROM bulletin_json_files)
GROUP BY folder, path HAVING count(DISTINCT landed_at) >= 2
"""

LANDING_DELAYS_SQL = """
SELECT folder, CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS files,
       avg(h) AS mean_delay_hours, max(h) AS max_delay_hours,
       count(*) FILTER (WHERE h > 7 * 24) AS over_age_limit
FROM (SELECT DISTINCT 'text' AS folder, path, landed_at,
             (epoch_us(landed_at) - epoch_us(modified_at)) / 3600000000.0 AS h FROM bulletin_files
      UNION ALL
      SELECT DISTINCT 'json', path, landed_at,
             (epoch_us(landed_at) - epoch_us(modified_at)) / 3600000000.0 FROM bulletin_json_files)
GROUP BY folder, day
"""
