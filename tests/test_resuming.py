"""Jobs called again with their output folder, exact CSV files and exact fingerprints."""

import csv
import datetime as dt
import glob

import pytest

from clickcredit import jobs
from clickcredit.sources import ingest
from clickcredit.sources import tables as t
from clickcredit.sources.publish import read_csv_report, write_csv_report
from tests.fixtures import ts

STREAMS = ["streaming_sessions_dedup", "streaming_daily_visitors", "streaming_visit_sessions", "streaming_bot_alerts",
           "streaming_lead_attribution", "streaming_lead_status_upsert"]


def rows_of(df) -> list:
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def arriving(spark, odd, tmp_path_factory):
    """The odd tables with visits and lead updates in files of their own: most of them now, the rest in a second folder."""
    folder, rest = tmp_path_factory.mktemp("now"), tmp_path_factory.mktemp("rest")
    for name in t.SCHEMAS:
        table = t.read_table(spark, odd, name)
        parts = table.randomSplit([0.6, 0.4], 3) if name in ("sessions", "lead_updates") else [table]
        parts[0].repartition(2).write.parquet(f"{folder}/{name}.parquet")
        for part in parts[1:]:
            part.repartition(2).write.parquet(f"{rest}/{name}.parquet")
    return str(folder), str(rest)


def test_streams_resume_with_new_files(spark, odd, arriving, tmp_path):
    folder, rest = arriving
    for name in STREAMS:
        getattr(jobs, name)(spark, folder, f"{tmp_path}/{name}").count()
    for name in ("sessions", "lead_updates"):
        t.read_table(spark, rest, name).write.mode("append").parquet(f"{folder}/{name}.parquet")
    for name in STREAMS:
        assert rows_of(getattr(jobs, name)(spark, folder, f"{tmp_path}/{name}")) == rows_of(getattr(jobs, name)(spark, odd)), name


def test_refresh_goes_on_after_the_step_that_failed(spark, odd, tmp_path, monkeypatch):
    def fail(*args):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patched:
        patched.setattr(ingest, "ingest_ad_spend", fail)
        with pytest.raises(RuntimeError):
            jobs.nightly_refresh(spark, odd, str(tmp_path))
    status = {r["step"]: r["status"] for r in jobs.nightly_refresh(spark, odd, str(tmp_path)).collect()}
    assert [s for s, done in status.items() if done == "skipped"] == ["ingest_sessions", "ingest_leads"]
    assert status["ingest_ad_spend"] == status["overall_conversion"] == "done"


def test_csv_reads_back_in_spark_and_python(spark, tmp_path):
    texts = ['say "hi"', "a,b", "back\\slash", '\\"', "two\nlines", " spaces ", "'"]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string").coalesce(1)
    write_csv_report(df, f"{tmp_path}/report")
    assert rows_of(read_csv_report(spark, f"{tmp_path}/report", df.schema)) == list(enumerate(texts))
    with open(glob.glob(f"{tmp_path}/report/*.csv")[0], newline="", encoding="utf-8") as file:
        assert [r[1] for r in csv.reader(file)][1:] == texts


def test_late_visits_are_counted(spark, tmp_path):
    """Invented visits: the second file's first visit comes hours after its window closed."""
    visit = lambda hm: ("v", ts("06-01", hm), "p", "s", "cpc", None, None)
    for rows in ([visit("08:00"), visit("12:00")], [visit("08:05"), visit("14:00")], [visit("16:00")]):
        spark.createDataFrame(rows, t.SESSIONS_SCHEMA).write.mode("append").parquet(f"{tmp_path}/in/sessions.parquet")
        windows = jobs.streaming_windowed_visits(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    missed = {r["window_start"]: r["missed"] for r in spark.read.parquet(f"{tmp_path}/out/missed").collect()}
    counted = {r["window_start"]: r["visits"] for r in windows.collect()}
    assert counted[ts("06-01", "08:00")] == 1 and missed == {ts("06-01", "08:00"): 1}


def test_join_state_is_kept_on_disk(spark, odd, tmp_path):
    key = "spark.sql.streaming.stateStore.providerClass"
    own = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    before = spark.conf.get(key)
    spark.conf.set(key, own)
    try:
        jobs.streaming_lead_attribution(spark, odd, str(tmp_path))
        assert spark.conf.get(key) == own
    finally:
        spark.conf.set(key, before)
    with open(f"{tmp_path}/checkpoint/credits/offsets/0", encoding="utf-8") as file:
        assert "RocksDBStateStoreProvider" in file.read()


def test_visit_sessions_need_no_state(spark, odd, tmp_path):
    jobs.streaming_visit_sessions(spark, odd, str(tmp_path))
    assert glob.glob(f"{tmp_path}/checkpoint/*") and not glob.glob(f"{tmp_path}/checkpoint/state/*")
