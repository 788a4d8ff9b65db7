"""Records and per-trigger reports of the bulletin streams, from landing logs.

With :func:`typedocs.streaming.admission.admit_files` deciding which landing
each stream takes, these jobs give what the live streams append (text
records, JSON records, both together), per-trigger arrival reports and the
event-time window counts, as batch Spark jobs over the logs. Contents are
read where they lie and reduced to extracted values there; the taken landings
are then picked by key, so no file content crosses the network except where
the output is the content itself.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from typedocs.functions.text import decode_utf8, normal_title
from typedocs.operators import extract as ex
from typedocs.sources.json_records import CORRUPT_FIELD, json_values
from typedocs.sources.landing import LANDING_KEY, key_columns, last_version_keys, pick, utc_day
from typedocs.sources.schemas import RECORD_COLUMNS
from typedocs.streaming.admission import ALREADY_TAKEN, TAKEN, TOO_OLD, admit_files

MICROS_PER_DAY = 86_400_000_000


def corrupt_files(log: DataFrame, keys: DataFrame) -> DataFrame:
    """``path, content, records`` of the JSON landings in ``keys`` with a corrupt record.

    Files are checked where they are read; only the bad ones carry their
    content on to the pick.
    """
    parsed = log.select(*key_columns(log), "content", json_values(F.col("content")).alias("r"))
    bad = parsed.where(F.exists("r", lambda x: x[CORRUPT_FIELD].isNotNull()))
    return pick(bad.select(*key_columns(log), "content", F.size("r").cast("bigint").alias("records")), keys).select("path", "content", "records")


class BulletinStreams:
    """The two bulletin streams (text folder and JSON folder) over their logs.

    Admission is computed once per folder and reused by every derived table.
    """

    def __init__(
        self,
        text_log: DataFrame,
        json_log: DataFrame,
        max_file_age_days: float = 7.0,
    ):
        self.text_log = text_log
        self.json_log = json_log
        self.max_file_age_days = max_file_age_days
        self._admissions: dict[str, DataFrame] = {}

    def _admission(self, folder: str) -> DataFrame:
        if folder not in self._admissions:
            log = self.text_log if folder == "text" else self.json_log
            self._admissions[folder] = admit_files(log, self.max_file_age_days)
        return self._admissions[folder]

    def admit_both(self) -> "BulletinStreams":
        """Decide both folders at once: their jobs are independent, so they are
        submitted from two threads and share the cluster."""
        missing = [f for f in ("text", "json") if f not in self._admissions]
        if len(missing) == 2:
            with ThreadPoolExecutor(max_workers=2) as pool:
                for folder, adm in zip(missing, pool.map(self._admit, missing)):
                    self._admissions[folder] = adm
        return self

    def _admit(self, folder: str) -> DataFrame:
        log = self.text_log if folder == "text" else self.json_log
        return admit_files(log, self.max_file_age_days)

    @property
    def text_admission(self) -> DataFrame:
        """Fate of each text-folder landing (computed once, on first use)."""
        return self._admission("text")

    @property
    def json_admission(self) -> DataFrame:
        """Fate of each JSON-folder landing (computed once, on first use)."""
        return self._admission("json")

    # -- what each stream reads

    def taken_keys(self, folder: str) -> DataFrame:
        """``path, landed_at, day`` of each landing the folder's stream takes;
        ``day`` is the day it is read."""
        adm = self._admission(folder)
        return adm.where(F.col("status") == TAKEN).select(*LANDING_KEY, F.col("read_on").alias("day"))

    def missed_keys(self, folder: str) -> DataFrame:
        """``path, landed_at, reason`` of each path whose last version the
        stream did not read: ``rewritten`` after an earlier one was read, or ``late``."""
        last = last_version_keys(self.text_log if folder == "text" else self.json_log, include_hidden=False)
        reason = F.when(F.col("status") == ALREADY_TAKEN, "rewritten").when(F.col("status") == TOO_OLD, "late")
        missed = self._admission(folder).select(*LANDING_KEY, reason.alias("reason")).where("reason IS NOT NULL")
        return missed.join(last, LANDING_KEY)

    def text_documents(self) -> DataFrame:
        """``path, value``: each taken non-empty text file, whole and untouched."""
        docs = self.text_log.where(F.col("size_bytes") > 0).select(
            *LANDING_KEY, decode_utf8("content").alias("value")
        )
        return pick(docs, self.taken_keys("text")).select("path", "value")

    def text_records(self) -> DataFrame:
        """Extracted records of the taken text files: ``path, landed_at, day`` and 13 columns."""
        return ex.text_records(self.text_log, self.taken_keys("text"))

    def json_records(self) -> DataFrame:
        """Parsed records (16 fields and ``corrupt``) of the taken JSON files,
        with ``path, landed_at, day``."""
        return ex.json_records(self.json_log, self.taken_keys("json"))

    def json_line_records(self) -> DataFrame:
        keys = self.taken_keys("json").drop("day")
        return ex.json_line_records(self.json_log, keys).drop("landed_at")

    def records(self) -> DataFrame:
        """Both branches' records, 13 columns; corrupt JSON records included."""
        self.admit_both()
        text = self.text_records()
        json = ex.conform(self.json_records(), extra=[*LANDING_KEY, "day"])
        return text.unionByName(json).select(*RECORD_COLUMNS)

    # -- per-trigger reports

    def late_files(self) -> DataFrame:
        """Landings skipped by the age rule alone, both folders."""
        self.admit_both()

        def late(adm: DataFrame, folder: str) -> DataFrame:
            return adm.where(F.col("status") == "too_old").select(
                F.lit(folder).alias("folder"), "path", "landed_at", "modified_at", "newest"
            )

        return late(self.text_admission, "text").unionByName(late(self.json_admission, "json"))

    def arrivals(self, records: DataFrame) -> DataFrame:
        """Per landing day: files read that day, paths landed that day but not
        read that day, and how many ``records`` have this ``day``."""
        self.admit_both()
        adm = self.text_admission.unionByName(self.json_admission)
        landed = adm.select("day", "path").distinct()
        read = (
            adm.where(F.col("status") == TAKEN)
            .select(F.col("read_on").alias("day"), "path").distinct()
            .withColumn("read", F.lit(1))
        )
        per_path = landed.join(read, ["day", "path"], "full_outer")
        files = per_path.groupBy("day").agg(
            F.count(F.col("read")).alias("new_files"),
            F.count(F.when(F.col("read").isNull(), 1)).alias("skipped_files"),
        )
        return files.join(records.groupBy("day").agg(F.count("*").alias("records")), "day", "left").select(
            "day", "new_files", "skipped_files",
            F.coalesce("records", F.lit(0)).cast("bigint").alias("new_records"),
        )

    def shown_days(self, shown: DataFrame) -> DataFrame:
        """``day, records, shown`` of each landing day that takes a file, also of those whose files hold no record."""
        self.admit_both()
        adm = self.text_admission.unionByName(self.json_admission)
        days = adm.where(F.col("status") == TAKEN).select("day").distinct()
        return days.join(shown, "day", "left").fillna(0, ["records", "shown"])

    def text_windows(self, window_days: int = 1, delay_days: int = 3) -> DataFrame:
        """Taken text files counted per event-time window of their modification
        time, with a watermark of ``delay_days`` that advances after each
        landing day; files whose window closed before they arrived are dropped."""
        files = (
            self.text_admission.where((F.col("status") == TAKEN) & (F.col("size_bytes") > 0))
            .select("modified_at", "size_bytes", utc_day("landed_at").alias("d"))
            .withColumn("m_us", F.unix_micros("modified_at"))
        )
        per_day = files.groupBy("d").agg(F.max("m_us").alias("day_max"))
        w = Window.orderBy("d").rowsBetween(Window.unboundedPreceding, -1)
        marks = per_day.select(
            "d", (F.max("day_max").over(w) - F.lit(delay_days * MICROS_PER_DAY)).alias("wm_us")
        )
        if marks.count() <= 10_000_000:
            marks = F.broadcast(marks)
        width = window_days * MICROS_PER_DAY
        start_us = F.floor(F.col("m_us") / F.lit(width)) * F.lit(width)
        judged = files.join(marks, "d", "left").withColumn("start_us", start_us)
        kept = judged.where(
            F.col("wm_us").isNull() | (F.col("start_us") + F.lit(width) > F.col("wm_us"))
        )
        return kept.groupBy("start_us").agg(
            F.count(F.lit(1)).alias("files"), F.sum("size_bytes").cast("bigint").alias("bytes")
        ).select(F.timestamp_micros(F.col("start_us").cast("bigint")).alias("window_start"), "files", "bytes")

    def first_postings(self) -> DataFrame:
        """JSON postings (classcode, start_date, title) with the file that first
        brought each and the number of copies over the whole stream."""
        recs = self.json_records()
        keyed = recs.select(
            "classcode", "start_date", normal_title("file_name").alias("title"), "path", "landed_at"
        )
        grouped = keyed.groupBy("classcode", "start_date", "title").agg(
            F.min(F.struct("landed_at", "path")).alias("first"), F.count(F.lit(1)).alias("copies")
        )
        return grouped.select(
            "classcode", "start_date", "title",
            F.col("first.path").alias("first_path"), F.col("first.landed_at").alias("first_landed_at"),
            "copies",
        )
