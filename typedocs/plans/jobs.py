"""Ready-to-run jobs over a folder of Parquet tables.

Each function takes ``(spark, tables_dir)``, where ``tables_dir`` holds
``<table>.parquet`` folders, and returns a DataFrame. The bulletin tables are:

* ``bulletin_files`` - landing log of the watched text folder
  (``path, landed_at, modified_at, size_bytes, content BINARY``);
* ``bulletin_json_files`` - landing log of the watched JSON folder
  (same columns, ``content STRING``);
* ``landed_bulletins`` - the typed 13-column bulletin table.

Jobs that write (sinks, compaction, partitioned layout) write under a new
folder in the session's checkpoint folder and return what they wrote, read
back.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from typedocs.functions.bulletin import LENIENT_RULES, Rule
from typedocs.functions.text import normal_title
from typedocs.operators import approx, audit, bulletin_table, chains, history, models, openings, postings, reconcile, search, sequences
from typedocs.operators import extract as ex
from typedocs.plans import maintenance
from typedocs.plans.ingest import start_sinks
from typedocs.session import scratch_folder
from typedocs.sources.landing import current_versions, first_version_keys, last_version_keys, read_table, spread, stream_table, with_first_rows, with_log_row
from typedocs.sources.schemas import RECORD_COLUMNS
from typedocs.streaming.replay import BulletinStreams, corrupt_files
from typedocs.streaming.sinks import SHOWN, start_parquet_sink, watch_by_day

TEXT_LOG = "bulletin_files"
JSON_LOG = "bulletin_json_files"
LANDED = "landed_bulletins"
#: Catalog table of records that belong to no posting.
WITHOUT_POSTING = "records_without_posting"


def _text_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TEXT_LOG)


def _json_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, JSON_LOG)


def _landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LANDED)


# ---------------------------------------------------------------- extraction


def flatten_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed text document on one line; every line break becomes one space."""
    return ex.flatten_landings(_text_log(spark, tables_dir))


def flatten_text_lf_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed text document flattened by the older rule (LF deleted, CR a space)."""
    return ex.flatten_landings(_text_log(spark, tables_dir), join_lf=True)


def _single_field(spark: SparkSession, tables_dir: str, *fields: str) -> DataFrame:
    return ex.landing_fields(_text_log(spark, tables_dir), list(fields))


def extract_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First non-blank line of each landed document, the record's file_name."""
    return _single_field(spark, tables_dir, "file_name")


def extract_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job title of each landed document, read from the raw text."""
    return _single_field(spark, tables_dir, "position")


def extract_class_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class code after the 'Class Code:' label, leading zeros kept, per landed document."""
    return _single_field(spark, tables_dir, "classcode")


def extract_open_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opening date (MM-DD-YY after 'Open Date:', 69-99 in the 1900s) per landed document."""
    return _single_field(spark, tables_dir, "start_date")


def extract_close_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First upper-case 'MONTH D, YYYY' date, the closing date, per landed document."""
    return _single_field(spark, tables_dir, "end_date")


def extract_salary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salary range: first amount and last amount of an optional second range, per landed document."""
    return _single_field(spark, tables_dir, "salary_start", "salary_end")


def extract_requirements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requirements section, from its heading to the last PROCESS NOTES, per landed document."""
    return _single_field(spark, tables_dir, "req")


def extract_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notes section, from the first NOTE(S): to the last DUTIES in any case, per landed document."""
    return _single_field(spark, tables_dir, "notes")


def extract_duties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duties section, from DUTIES: to the nearest REQ and a capital, per landed document."""
    return _single_field(spark, tables_dir, "duties")


def extract_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Selection methods (capitalised words before a dot leader), in order, per landed document."""
    return _single_field(spark, tables_dir, "selection")


def extract_experience(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number word of the required years of full-time experience, per landed document."""
    return _single_field(spark, tables_dir, "experience_length")


def extract_education(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number word of the required years of college or university, per landed document."""
    return _single_field(spark, tables_dir, "education_length")


def extract_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'Online' when applications are only accepted online, else 'Mail or In Person'."""
    return _single_field(spark, tables_dir, "application_location")


def extract_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All fourteen bulletin fields of every landed document, in one pass."""
    return ex.landing_fields(_text_log(spark, tables_dir))


def extract_with_user_rules(
    spark: SparkSession, tables_dir: str, own_rules: Mapping[str, Rule] = LENIENT_RULES
) -> DataFrame:
    """The fields of every landed document, by the caller's rules where given and the bundled ones elsewhere."""
    return ex.landing_fields(_text_log(spark, tables_dir), own_rules=own_rules)


def rule_change_impact(
    spark: SparkSession, tables_dir: str, own_rules: Mapping[str, Rule] = LENIENT_RULES
) -> DataFrame:
    """Per field: how many landed documents keep, gain, lose or change it under the caller's rules."""
    return audit.rule_change_impact(_text_log(spark, tables_dir), own_rules)


def documents_extract_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bulletin rule set over the general ``documents`` corpus (mostly not bulletins)."""
    docs = read_table(spark, tables_dir, "documents")
    return ex.document_fields(docs, "doc_id", "text")


def bulletin_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many bulletin markers each landed document has, and whether it is a bulletin."""
    return audit.bulletin_signals(_text_log(spark, tables_dir))


def strict_extraction_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed documents whose matched opening or closing date is not a real date, by field."""
    return audit.date_conversion_errors(_text_log(spark, tables_dir))


# ---------------------------------------------------------------- file audits


def text_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checks of each text file at its last version: empty, hidden, UTF-8, BOM, line ends, blank title."""
    return audit.text_file_audit(_text_log(spark, tables_dir))


def json_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checks of each JSON file at its last version: shape, objects held, typed fit, objects a multi-line reader drops."""
    return audit.json_file_audit(_json_log(spark, tables_dir))


def json_key_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys and value types of the JSON records, with those that the fixed schema drops."""
    return audit.json_key_inventory(_json_log(spark, tables_dir))


def rewritten_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paths landed more than once, per folder, with first and last landing and whether content changed."""
    return audit.rewritten_files(_text_log(spark, tables_dir), _json_log(spark, tables_dir))


def landing_delay_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per folder and landing day: files, mean and largest modification-to-landing
    delay in hours, and files past the 7-day age limit on landing."""
    return audit.landing_delays(_text_log(spark, tables_dir), _json_log(spark, tables_dir))


def extraction_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing month and field: landed bulletin documents and how many had
    the field extracted, to spot layout changes."""
    return audit.extraction_coverage(_text_log(spark, tables_dir))


# ---------------------------------------------------------------- bulletin table


def bulletin_exact_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct bulletin records with the number of exact copies of each."""
    return bulletin_table.exact_duplicates(_landed(spark, tables_dir))


def bulletin_latest_by_class_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current (latest opened) bulletin of each class code and its posting count."""
    return bulletin_table.latest_by_class_code(_landed(spark, tables_dir))


def open_bulletins_on_date(spark: SparkSession, tables_dir: str, day: str = "2019-06-01") -> DataFrame:
    """Bulletins open for applications on ``day`` (start_date <= day <= end_date)."""
    return bulletin_table.open_on(_landed(spark, tables_dir), day)


def salary_band_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salary band of each class code: postings, rows with a salary, lowest start, highest end, mean midpoint."""
    return bulletin_table.salary_band_by_class(_landed(spark, tables_dir))


def selection_method_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mentions and bulletins per selection method."""
    return bulletin_table.selection_method_counts(_landed(spark, tables_dir))


def experience_education_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bulletins per (experience_length, education_length) pair, values as written."""
    return bulletin_table.experience_education_matrix(_landed(spark, tables_dir))


def application_channel_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month of opening: online, mail and other counts and the online share."""
    return bulletin_table.application_channel_share(_landed(spark, tables_dir))


def openings_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month of opening: bulletins, distinct class codes and distinct titles."""
    return bulletin_table.openings_by_month(_landed(spark, tables_dir))


def date_salary_sanity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per record and broken rule: end before start, inverted or half salary."""
    return bulletin_table.date_salary_sanity(_landed(spark, tables_dir))


def missing_field_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per record column: rows, nulls, blank strings and the null share."""
    return bulletin_table.missing_field_report(_landed(spark, tables_dir))


def title_normalized_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per title regardless of case and spacing: bulletins, spellings and class codes."""
    return bulletin_table.title_groups(_landed(spark, tables_dir))


def class_code_title_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class codes used with two or more titles, with those titles."""
    return bulletin_table.class_code_title_conflicts(_landed(spark, tables_dir))


def top_posted_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most posted titles, ranked."""
    return bulletin_table.top_titles(_landed(spark, tables_dir), 10)


def duties_keyword_search(spark: SparkSession, tables_dir: str, term: str = "inspection") -> DataFrame:
    """Bulletins whose duties contain ``term``, ignoring case."""
    return bulletin_table.duties_search(_landed(spark, tables_dir), term)


def salary_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salary-start percentiles (10, 25, 50, 75, 90) in one pass, rank error about 0.01%."""
    return approx.salary_quantiles(_landed(spark, tables_dir))


def distinct_titles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct titles per year of opening (HLL sketch; exact for small counts)."""
    return approx.distinct_titles_by_year(_landed(spark, tables_dir))


def frequent_class_codes_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class codes carrying at least 1% of the postings, with their counts."""
    return approx.frequent_class_codes(_landed(spark, tables_dir))


# ---------------------------------------------------------------- streams, from the logs


def _streams(spark: SparkSession, tables_dir: str) -> BulletinStreams:
    return BulletinStreams(_text_log(spark, tables_dir), _json_log(spark, tables_dir))


def read_text_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each text file the stream takes, whole, as one document row."""
    return _streams(spark, tables_dir).text_documents()


def read_json_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of each JSON file the stream takes, typed by the fixed schema."""
    return _streams(spark, tables_dir).json_records().drop("landed_at", "day")


def read_json_lines_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The taken JSON files read line by line, so JSON Lines files give every record."""
    return _streams(spark, tables_dir).json_line_records()


def json_corrupt_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine folder: taken JSON files that hold a corrupt record, with their raw text.

    The records of all other taken files go to a bulletin table beside it.
    """
    root = scratch_folder(spark, "quarantine")
    log, keys = _log_stream(spark, tables_dir, JSON_LOG, _streams(spark, tables_dir).taken_keys("json"))
    good = ex.conform(ex.json_records(log, keys).where("NOT corrupt"))
    appended(good, f"{root}/bulletins", f"{root}/bulletins-checkpoint")
    return appended(corrupt_files(log, keys), f"{root}/files", f"{root}/files-checkpoint")


def appended(records: DataFrame, output: str, checkpoint: str) -> DataFrame:
    """Append what a stream of records has not delivered yet to the table ``output``; the whole table, read back.

    A run with the same folders goes on where the last one ended, so a
    repeated run over an unchanged source adds nothing.
    """
    start_parquet_sink(records, output, checkpoint, available_now=True).awaitTermination()
    return records.sparkSession.read.schema(records.schema).parquet(output)


def _watched_table(records: DataFrame) -> DataFrame:
    """The table that a live run appends to every 5 seconds while a second query prints its first records; read back once all has landed."""
    spark, root = records.sparkSession, scratch_folder(records.sparkSession, "stream")
    start_sinks(records, f"{root}/table", f"{root}/checkpoint", console_checkpoint=f"{root}/console-checkpoint").drain()
    return spark.read.schema(records.schema).parquet(f"{root}/table")


def _new_table(records: DataFrame) -> DataFrame:
    root = scratch_folder(records.sparkSession, "stream")
    return appended(records, f"{root}/table", f"{root}/checkpoint")


def _log_stream(spark: SparkSession, tables_dir: str, name: str, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A landing log as a stream, and the ``keys`` to pick from it, each with the log row to take.

    The keys are written to a folder, so that every batch joins the same ones.
    """
    table, folder = read_table(spark, tables_dir, name), scratch_folder(spark, "keys")
    keys = with_first_rows(keys, table)
    keys.write.parquet(folder)
    return spread(with_log_row(stream_table(spark, tables_dir, name)), table), spark.read.schema(keys.schema).parquet(folder)


def _text_stream(spark: SparkSession, tables_dir: str, keys: DataFrame, *extra: str) -> DataFrame:
    """Records of the text landings in ``keys``, as a stream over the log, after any ``extra`` columns of the keys."""
    return ex.text_records(*_log_stream(spark, tables_dir, TEXT_LOG, keys)).select(*extra, *RECORD_COLUMNS)


def _json_stream(spark: SparkSession, tables_dir: str, keys: DataFrame, *extra: str) -> DataFrame:
    """The same for the JSON landings in ``keys``; their ``corrupt`` mark can be an extra column too."""
    return ex.conform(ex.json_records(*_log_stream(spark, tables_dir, JSON_LOG, keys)), extra=list(extra))


def _both_streams(spark: SparkSession, tables_dir: str, streams: BulletinStreams, *extra: str) -> DataFrame:
    """Records of all landings that the two streams take."""
    text, json = streams.admit_both().taken_keys("text"), streams.taken_keys("json")
    return _text_stream(spark, tables_dir, text, *extra).unionByName(_json_stream(spark, tables_dir, json, *extra))


def text_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table that the text stream appends to: one extracted 13-column record per taken non-empty file."""
    return _new_table(_text_stream(spark, tables_dir, _streams(spark, tables_dir).taken_keys("text")))


def json_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table that the JSON stream appends to: conformed records, corrupt ones kept and marked."""
    records = _json_stream(spark, tables_dir, _streams(spark, tables_dir).taken_keys("json"), "corrupt")
    return _new_table(records.select(*RECORD_COLUMNS, "corrupt"))


def union_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text and JSON records merged by column name, each kept as often as it occurs."""
    s = _streams(spark, tables_dir)
    return ex.union_records(s.text_records(), s.json_records())


def bulletin_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bulletin table that the text and JSON streams append to together, watched on the console."""
    return _watched_table(_both_streams(spark, tables_dir, _streams(spark, tables_dir)))


def missed_file_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table of records that the streams missed: of files too old on arrival, or rewritten after they were read.

    It lies beside the streams' own table, to be read together with it, as a
    file sink lets only one query write to a folder.
    """
    return _new_table(missed_records(spark, tables_dir))


def missed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """These records as a stream, with their folder, path, landing time and the reason."""
    s, origin = _streams(spark, tables_dir).admit_both(), ["path", "landed_at", "reason"]
    text = _text_stream(spark, tables_dir, s.missed_keys("text"), *origin).select(F.lit(ex.TEXT).alias("folder"), "*")
    return text.unionByName(_json_stream(spark, tables_dir, s.missed_keys("json"), *origin).select(F.lit(ex.JSON).alias("folder"), "*"))


def late_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files the streams skip because they are more than 7 days older than the newest taken file."""
    return _streams(spark, tables_dir).late_files()


def stream_incremental_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing day: files taken, paths not taken, and records appended to a new table."""
    s = _streams(spark, tables_dir)
    return s.arrivals(_new_table(_both_streams(spark, tables_dir, s, "day")))


def bulletin_console_watch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Print the records that each landing day brings; per day, how many there were and how many were printed."""
    s, root = _streams(spark, tables_dir), scratch_folder(spark, "console")
    watch_by_day(_both_streams(spark, tables_dir, s, "day"), f"{root}/shown", f"{root}/checkpoint").awaitTermination()
    return s.shown_days(spark.read.schema(SHOWN).parquet(f"{root}/shown"))


def bulletins_per_landing_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text files per one-day event-time window of their modification time, under a 3-day watermark."""
    return _streams(spark, tables_dir).text_windows()


def stream_dedup_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each JSON posting once, with the file that brought it first and its number of copies."""
    return _streams(spark, tables_dir).first_postings()


# ---------------------------------------------------------------- folders as they stand


def _current_branches(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Text and JSON records of each non-hidden path at its last version."""
    text = ex.text_records(*current_versions(_text_log(spark, tables_dir)))
    json = ex.json_records(*current_versions(_json_log(spark, tables_dir)))
    return text, json


def bulletin_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A new bulletin table filled from both folders as they stand: each path once, at its last version."""
    last = [last_version_keys(log(spark, tables_dir), include_hidden=False) for log in (_text_log, _json_log)]
    return _new_table(_text_stream(spark, tables_dir, last[0]).unionByName(_json_stream(spark, tables_dir, last[1])))


def posting_master_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each posting once, with the newest value of every field from all its text and JSON records.

    Records that lack a part of the key become the table ``records_without_posting``.
    """
    extracted, root = postings.with_title(*_current_branches(spark, tables_dir)), scratch_folder(spark, "postings")
    # Both tables filter by extracted fields; straight from the files, each filter would extract these again.
    records = spark.read.schema(extracted.schema).parquet(maintenance.write_version(extracted, root))
    maintenance.replace_table(spark, WITHOUT_POSTING, records.where(f"NOT ({postings.HAS_KEY})"), root)
    files = _text_log(spark, tables_dir).count() + _json_log(spark, tables_dir).count()
    return postings.merged(records.where(postings.HAS_KEY), files)


def landed_completeness_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings in the folders that the landed table lacks, with the files to load again."""
    records = postings.with_title(*_current_branches(spark, tables_dir))
    return postings.not_landed(records.where(postings.HAS_KEY), _landed(spark, tables_dir))


def bulletin_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each text bulletin said, and from when to when, through all its revisions."""
    return history.versions(_text_log(spark, tables_dir))


def conform_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both branches projected to the 13 record columns, with branch and source path."""
    text, json = _current_branches(spark, tables_dir)
    t = text.select(F.lit(ex.TEXT).alias("branch"), "path", *RECORD_COLUMNS)
    j = ex.conform(json, extra=["path"]).select(F.lit(ex.JSON).alias("branch"), "path", *RECORD_COLUMNS)
    return t.unionByName(j)


def text_json_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings found in both folders (current versions) whose text and JSON records
    disagree, one row per differing field."""
    text_log, json_log = _text_log(spark, tables_dir), _json_log(spark, tables_dir)
    last_text = last_version_keys(text_log, include_hidden=False)
    text = ex.landing_fields(text_log.where(F.col("size_bytes") > 0), ["file_name", "classcode", "start_date", *reconcile.COMPARED], keys=last_text)
    json = ex.json_records(json_log, last_version_keys(json_log, include_hidden=False))
    return reconcile.text_json_differences(text, json.where(~F.col("corrupt")))


CURRENT_LANDED = "landed_bulletins_current"


def bulletin_merge_into_landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bulletin table after upserting the text stream's records by
    (classcode, start_date), the newest file winning.

    The merged table is written as a new version under the checkpoint folder
    and the table name ``landed_bulletins_current`` is switched to it, so
    readers of that name see the old table or the new one, never a mix.
    """
    root = scratch_folder(spark, "landed-bulletins")
    extracted = _streams(spark, tables_dir).text_records()
    extracted.write.parquet(f"{root}/extracted")  # the merge reads its source three times
    source = spark.read.schema(extracted.schema).parquet(f"{root}/extracted")
    merged = reconcile.merge_by_key(_landed(spark, tables_dir), source)
    return maintenance.replace_table(spark, CURRENT_LANDED, merged, root).select(*RECORD_COLUMNS)


# ---------------------------------------------------------------- chains, layout, models


def _first_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``path, classcode, title`` of each text file as it first landed."""
    log = _text_log(spark, tables_dir)
    firsts = first_version_keys(log, include_hidden=False)
    fields = ex.landing_fields(log.where(F.col("size_bytes") > 0), ["file_name", "classcode"], keys=firsts)
    return fields.select("path", "classcode", normal_title("file_name").alias("title"))


def _chains(files: DataFrame) -> DataFrame:
    links = files.select(
        "path",
        F.explode(F.array(
            F.when(F.col("classcode").isNotNull(), F.concat(F.lit("c:"), "classcode")),
            F.when(F.col("title") != "", F.concat(F.lit("t:"), "title")),
        )).alias("key"),
    )
    return chains.connected_chains(links)


def repost_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files linked through a shared class code or title, transitively."""
    return _chains(_first_titles(spark, tables_dir))


def repost_chain_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per title: its re-posting chain, the chain's files and titles, and the files with this title."""
    files = _first_titles(spark, tables_dir)
    return chains.chain_titles(_chains(files), files)


def bulletin_partitioned_by_open_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bulletin table written partitioned by month of opening, read back."""
    target = scratch_folder(spark, "by-open-month")
    return maintenance.write_by_open_month(_landed(spark, tables_dir), target)


def _text_bulletins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current non-hidden, non-empty text bulletins with their fields and text."""
    log = _text_log(spark, tables_dir)
    files = log.where(F.col("size_bytes") > 0)
    current = last_version_keys(log, include_hidden=False)
    fields = ex.landing_fields(files, ["file_name", "classcode", "salary_start", "salary_end", "duties"], keys=current)
    text = ex.flatten_landings(files, keys=current).withColumnRenamed("flat", "text")
    return fields.join(text, ["path", "landed_at"])


def salary_model_from_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted salary ranges for text bulletins whose salary could not be read,
    learned from the bulletins (text and landed table) whose salary is known."""
    docs = _text_bulletins(spark, tables_dir)
    landed = _landed(spark, tables_dir).where(
        F.col("salary_start").isNotNull() & F.col("salary_end").isNotNull() & F.col("file_name").isNotNull()
    ).select("file_name", "salary_start", "salary_end", F.concat_ws(" ", "req", "notes", "duties").alias("text"))
    known = docs.where(F.col("salary_start").isNotNull()).select(
        "file_name", "salary_start", "salary_end", "text"
    ).unionByName(landed)
    unknown = docs.where(F.col("salary_start").isNull())
    start, end = models.salary_model(known, unknown)
    return start.predictions.join(end.predictions.select("path", "salary_end_pred"), "path").select(
        "path", "file_name", F.round("salary_start_pred", 0).alias("salary_start_pred"),
        F.round("salary_end_pred", 0).alias("salary_end_pred"),
        F.lit(start.score).alias("holdout_rmse_start"), F.lit(start.baseline).alias("baseline_rmse_start"),
    )


def salary_model_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far salaries predicted from a bulletin's text are off, for bulletins opened on the first six days of a month."""
    log = _text_log(spark, tables_dir)
    keys = last_version_keys(log, include_hidden=False)
    fields = ["file_name", "start_date", "salary_start", "salary_end", "duties", "req", "notes"]
    text = F.concat_ws(" ", "file_name", "duties", "req", "notes").alias("text")
    columns = ["start_date", "salary_start", "salary_end", text]
    cases = ex.landing_fields(log, fields, keys=keys).where("start_date IS NOT NULL AND salary_start IS NOT NULL AND salary_end IS NOT NULL")
    return models.salary_model_scores(cases.select(*columns), _landed(spark, tables_dir).select(*columns))


def class_code_from_title_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggested class codes for text bulletins without a Class Code line,
    learned from titles and duties of bulletins that have one."""
    docs = _text_bulletins(spark, tables_dir)
    landed = _landed(spark, tables_dir).where(
        F.col("classcode").isNotNull() & F.col("file_name").isNotNull()
    ).select("file_name", "duties", "classcode")
    known = docs.where(F.col("classcode").isNotNull()).select("file_name", "duties", "classcode").unionByName(landed)
    unknown = docs.where(F.col("classcode").isNull())
    fitted = models.class_code_model(known, unknown)
    return fitted.predictions.select(
        "path", "file_name", "classcode_pred",
        F.lit(fitted.score).alias("holdout_accuracy"), F.lit(fitted.baseline).alias("baseline_accuracy"),
    )


# ---------------------------------------------------------------- patterns across bulletins


def _current_fields(spark: SparkSession, tables_dir: str, fields: list[str]) -> DataFrame:
    """The given fields of each non-hidden path at its last version."""
    log, keys = current_versions(_text_log(spark, tables_dir))
    return ex.landing_fields(log, fields, keys=keys)


def peak_open_bulletins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most bulletins that were open on one day, per class code and over all, and when."""
    return openings.peak_open(_landed(spark, tables_dir))


def selection_step_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Selection methods that follow each other, in this order, in at least 1% of the bulletins that name any."""
    return sequences.frequent_sequences(_current_fields(spark, tables_dir, ["selection"]))


def bulletin_ranked_search(spark: SparkSession, tables_dir: str, query: str = "inspects bridge joints") -> DataFrame:
    """The 20 bulletins whose duties and requirements fit a query best, from a new index."""
    folder = scratch_folder(spark, "search-index")
    fields = _current_fields(spark, tables_dir, ["duties", "req"])
    search.write_index(fields.select("path", F.concat_ws(" ", "duties", "req").alias("text")), folder)
    return search.search(spark, folder, query)
