"""Plan properties that matter at scale: file contents are never shuffled to
pick versions or taken files, and extraction adds no shuffle of its own."""

import os
import re

import pytest

from typedocs.operators import audit
from typedocs.operators import extract as ex
from typedocs.plans import jobs
from typedocs.sources.landing import last_version_keys, last_versions
from typedocs.streaming.replay import BulletinStreams


@pytest.fixture(scope="module")
def split_logs(spark, data_dir, tmp_path_factory):
    """The sf0.01 logs stored as many files, so a scan has more tasks than cores."""
    root = str(tmp_path_factory.mktemp("logs"))
    for name in ("bulletin_files", "bulletin_json_files"):
        spark.read.parquet(os.path.join(data_dir, "sf0.01", f"{name}.parquet")).repartition(32).write.parquet(
            f"{root}/{name}"
        )
    return spark.read.parquet(f"{root}/bulletin_files"), spark.read.parquet(f"{root}/bulletin_json_files")


def _moves_content(df):
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search(r"Exchange[^\n]*\n[^\n]*content#", plan))


def test_the_check_sees_a_content_shuffle(spark, split_logs):
    text_log, _ = split_logs
    assert _moves_content(last_versions(text_log))


def test_stream_records_do_not_shuffle_contents(spark, split_logs):
    text_log, json_log = split_logs
    streams = BulletinStreams(text_log, json_log)
    assert not _moves_content(streams.text_records())
    assert not _moves_content(streams.json_records())


def test_current_versions_and_audits_do_not_shuffle_contents(spark, split_logs):
    text_log, json_log = split_logs
    assert not _moves_content(ex.text_records(text_log, last_version_keys(text_log)))
    assert not _moves_content(audit.text_file_audit(text_log))
    assert not _moves_content(audit.json_file_audit(json_log))


def test_extracted_values_are_not_sent_through_the_driver(split_logs):
    _, json_log = split_logs
    inventory = audit.json_key_inventory(json_log)
    inventory.collect()
    assert "BroadcastExchange" not in inventory._jdf.queryExecution().executedPlan().toString()


def test_current_records_are_neither_sorted_nor_kept(spark, data_dir, capsys):
    jobs.conform_schema(spark, f"{data_dir}/sf0.001").explain()
    steps = capsys.readouterr().out.splitlines()
    assert any("ShuffledHashJoin" in s for s in steps)
    assert not any("req#" in s for s in steps if "Aggregate" in s or "Sort" in s)
