"""Landing days and windows are UTC days, whatever the session time zone."""

import os

from pyspark.sql import functions as F

from typedocs.operators.audit import landing_delays
from typedocs.sources.landing import read_table
from typedocs.streaming.replay import BulletinStreams


def _as_text(df):
    cols = [
        F.date_format(F.col(c), "yyyy-MM-dd'T'HH:mm:ss").alias(c) if t == "timestamp" else F.col(c).cast("string").alias(c)
        for c, t in df.dtypes
    ]
    return df.select(*cols)


def test_reports_do_not_depend_on_the_session_time_zone(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    before = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for tz in ("UTC", "Pacific/Kiritimati"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            text, js = read_table(spark, folder, "bulletin_files"), read_table(spark, folder, "bulletin_json_files")
            streams = BulletinStreams(text, js)
            frames = [streams.arrivals(streams.text_records()), streams.text_windows(), streams.late_files(), landing_delays(text, js)]
            spark.conf.set("spark.sql.session.timeZone", "UTC")
            results.append([sorted(map(tuple, _as_text(f).collect()), key=repr) for f in frames])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1]
