"""Streams over a table split into many files must equal the batch jobs."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sitepulse.plans import bridge_jobs, sensor_jobs, stream_jobs
from tests.conftest import sf_dir


def split_tables(src: str, dst: str, names, parts: int = 4):
    """Copy tables into ``dst`` as folders of ``parts`` files, rows kept in table order."""
    for name in names:
        table = pq.read_table(os.path.join(src, f"{name}.parquet"))
        os.makedirs(os.path.join(dst, f"{name}.parquet"))
        step = -(-table.num_rows // parts)
        for i in range(parts):
            pq.write_table(table.slice(i * step, step),
                           os.path.join(dst, f"{name}.parquet", f"part-{i:03d}.parquet"))
    return dst


def rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=str)


@pytest.fixture(scope="module")
def split_dir(tmp_path_factory):
    base = str(tmp_path_factory.mktemp("split"))
    return split_tables(sf_dir("odd"), base, ["sensor_docs", "property_updates", "device_messages",
                                              "registered_things", "entity_docs"])


def test_stream_event_counts_equal_batch(spark, split_dir, scratch):
    got = stream_jobs.stream_event_counts(spark, split_dir, root=scratch, max_files_per_trigger=1)
    want = sensor_jobs.events_per_device_type(spark, sf_dir("odd"))
    key = ["device_type", "n_events"]
    assert rows(got, key) == rows(want, key)
    # rerun from the checkpoint: nothing is counted twice
    again = stream_jobs.stream_event_counts(spark, split_dir, root=scratch, max_files_per_trigger=1)
    assert rows(again, key) == rows(want, key)


def test_stream_latest_values_equal_batch(spark, split_dir, scratch):
    got = stream_jobs.stream_latest_values(spark, split_dir, root=scratch, max_files_per_trigger=1)
    want = bridge_jobs.latest_property_values(spark, sf_dir("odd"))
    cols = ["oid", "pid", "ts", "seq", "value_json", "timestamp"]
    assert rows(got, cols) == rows(want, cols)
    again = stream_jobs.stream_latest_values(spark, split_dir, root=scratch, max_files_per_trigger=1)
    assert again.count() == want.count()


def test_stream_message_ingest_equal_batch(spark, split_dir, scratch):
    got = stream_jobs.stream_message_ingest(spark, split_dir, root=scratch, max_files_per_trigger=1)
    want = bridge_jobs.payloads_to_events(spark, sf_dir("odd"))
    assert rows(got, got.columns) == rows(want, want.columns)
    quarantined = spark.read.parquet(f"{scratch}/quarantine").count()
    total = spark.read.parquet(f"{sf_dir('odd')}/device_messages.parquet").count()
    assert quarantined + got.count() == total
    again = stream_jobs.stream_message_ingest(spark, split_dir, root=scratch, max_files_per_trigger=1)
    assert again.count() == got.count()


def test_stream_anomalies_flag_live_rows(spark, split_dir, scratch):
    got = stream_jobs.stream_sensor_anomalies(spark, split_dir, root=scratch, max_files_per_trigger=1)
    docs = spark.read.parquet(f"{sf_dir('odd')}/sensor_docs.parquet")
    live_ids = docs.where(F.col("key") >= "2026-03-16").select(F.col("id").alias("event_id"))
    assert got.count() > 0
    assert got.join(live_ids, "event_id", "left_anti").count() == 0
    assert got.where((F.abs("zscore") < 2)).count() == 0
    from sitepulse.plans.sensor_sql import HISTORY_SCORED_STREAM_SQL
    from tests.helpers import assert_same, duck
    assert_same(got.toPandas(), duck(sf_dir("odd")).execute(HISTORY_SCORED_STREAM_SQL).fetchdf())


def test_publish_snapshots_equal_batch_payloads(spark, split_dir, scratch):
    got = stream_jobs.publish_device_snapshots(spark, split_dir, root=scratch, max_files_per_trigger=1)
    want = bridge_jobs.payload_json(spark, sf_dir("odd"))
    things = spark.read.parquet(f"{sf_dir('odd')}/registered_things.parquet").count()
    assert got.count() == things
    want_map = {"d:q7x2mf:device:" + r["oid"]: r["value"] for r in want.collect()}
    import json
    for r in got.collect():
        assert json.loads(r["value"]) == json.loads(want_map[r["key"]])


def run_until_first_batch(job, spark, data_dir, root):
    """Start a stream job, stop it once its first micro-batch has finished."""
    original = stream_jobs._run

    def stop_after_first(query):
        while query.isActive and query.lastProgress is None:
            query.awaitTermination(0.2)
        query.stop()

    stream_jobs._run = stop_after_first
    try:
        job(spark, data_dir, root=root, trigger={"processingTime": "0 seconds"}, max_files_per_trigger=1)
    finally:
        stream_jobs._run = original


def test_counts_resume_after_stop(spark, split_dir, scratch):
    """One micro-batch, a stop, then the rest: the result equals one uninterrupted run."""
    run_until_first_batch(stream_jobs.stream_event_counts, spark, split_dir, scratch)
    got = stream_jobs.stream_event_counts(spark, split_dir, root=scratch, max_files_per_trigger=1)
    want = sensor_jobs.events_per_device_type(spark, sf_dir("odd"))
    assert rows(got, ["device_type", "n_events"]) == rows(want, ["device_type", "n_events"])


def test_ingest_resume_after_stop(spark, split_dir, scratch):
    run_until_first_batch(stream_jobs.stream_message_ingest, spark, split_dir, scratch)
    got = stream_jobs.stream_message_ingest(spark, split_dir, root=scratch, max_files_per_trigger=1)
    want = bridge_jobs.payloads_to_events(spark, sf_dir("odd"))
    assert rows(got, got.columns) == rows(want, want.columns)


def test_latest_values_resume_after_stop(spark, split_dir, scratch):
    run_until_first_batch(stream_jobs.stream_latest_values, spark, split_dir, scratch)
    got = stream_jobs.stream_latest_values(spark, split_dir, root=scratch, max_files_per_trigger=1)
    want = bridge_jobs.latest_property_values(spark, sf_dir("odd"))
    assert rows(got, want.columns) == rows(want, want.columns)


def test_streams_over_empty_input(spark, tmp_path_factory, scratch):
    src = str(tmp_path_factory.mktemp("empty"))
    for name in ("sensor_docs", "property_updates", "device_messages"):
        os.makedirs(os.path.join(src, f"{name}.parquet"))
    assert stream_jobs.stream_event_counts(spark, src, root=f"{scratch}/a").count() == 0
    assert stream_jobs.stream_latest_values(spark, src, root=f"{scratch}/b").count() == 0
    assert stream_jobs.stream_message_ingest(spark, src, root=f"{scratch}/c").count() == 0
    assert stream_jobs.stream_window_rollup(spark, src, root=f"{scratch}/d").count() == 0
    assert stream_jobs.stream_sensor_anomalies(spark, src, root=f"{scratch}/e").count() == 0


def test_first_snapshot_has_every_device_before_any_update(spark, tmp_path_factory, scratch):
    from sitepulse.sources.tables import read_table
    src = str(tmp_path_factory.mktemp("quiet"))
    os.makedirs(os.path.join(src, "property_updates.parquet"))
    for name in ("registered_things", "entity_docs"):
        read_table(spark, sf_dir("sf0.001"), name).write.parquet(os.path.join(src, f"{name}.parquet"))
    sent = stream_jobs.publish_device_snapshots(spark, src, root=f"{scratch}/f")
    devices = read_table(spark, src, "registered_things").select("oid").distinct().count()
    assert sent.count() == devices == sent.where("ts is null").count()


def test_single_file_table_streams_from_a_uri(spark, scratch):
    counts = stream_jobs.stream_event_counts(spark, f"file://{sf_dir('sf0.001')}", root=f"{scratch}/uri")
    assert counts.count() > 0


def forget_last_commit(root):
    """Have a stream repeat its last batch, as after a stop just before its end."""
    commits = f"{root}/_checkpoint/commits"
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(f"{commits}/{name}"):
            os.rename(f"{commits}/{name}", f"{root}/forgotten{name}")


def test_late_readings_reach_closed_windows(spark, split_dir, scratch):
    """Any batches, a replay of the last one included, give the batch rollup."""
    got = stream_jobs.stream_rollup_late_merge(spark, split_dir, root=scratch, max_files_per_trigger=1)
    want = sensor_jobs.window_rollup(spark, sf_dir("odd"))

    def rounded(df):
        return sorted(((r["device_id"], r["sensor"], r["ts"], r["max_value"], r["min_value"], round(r["avg_value"], 6))
                       for r in df.collect()), key=str)

    assert rounded(got) == rounded(want)
    late = spark.read.parquet(f"{scratch}/late")
    assert late.where("batch = 0").isEmpty() and not late.where("batch > 0").isEmpty()
    forget_last_commit(scratch)
    again = stream_jobs.stream_rollup_late_merge(spark, split_dir, root=scratch, max_files_per_trigger=1)
    assert rounded(again) == rounded(want)


def test_late_merge_groups_stored_and_new_windows_once(spark, scratch, monkeypatch):
    import datetime as dt

    from sitepulse.streaming import rollups

    def at(hour, minute, second=0):
        return dt.datetime(2026, 1, 1, hour, minute, second)

    batches = [
        [("a", "temp", at(1, 0), 1.0), ("a", "temp", at(1, 0), 1.0), (None, "temp", at(1, 0, 5), 2.0), ("a", "temp", None, 9.0)],
        [("a", "temp", None, 9.0)],
        [("a", "temp", at(8, 0), 4.0), ("a", "temp", at(1, 0, 10), 7.0)],
        [("a", "temp", at(1, 0, 20), 3.0), (None, "temp", at(1, 0, 6), 4.0), ("b", "temp", at(2, 0), 5.0), ("a", "temp", at(8, 0, 1), 6.0)],
    ]
    schema = "device_id string, sensor string, ts timestamp, value double"
    for i, readings in enumerate(batches):
        spark.createDataFrame(readings, schema).coalesce(1).write.parquet(f"{scratch}/in/p{i}")
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true")
              .parquet(f"{scratch}/in"))
    merged, merges = rollups._merged, []
    monkeypatch.setattr(rollups, "_merged", lambda windows: merges.append(1) or merged(windows))
    rollups.rollup_with_late_merge(stream, scratch, f"{scratch}/_checkpoint").awaitTermination()

    got = sorted((tuple(r) for r in rollups.read_rollup(spark, scratch).collect()), key=str)
    assert got == sorted([("a", "temp", at(1, 0), 7.0, 1.0, 3.0), (None, "temp", at(1, 0), 4.0, 2.0, 3.0),
                          ("b", "temp", at(2, 0), 5.0, 5.0, 5.0), ("a", "temp", at(8, 0), 6.0, 4.0, 5.0)], key=str)
    late = spark.read.parquet(f"{scratch}/late")
    assert sorted(r["n"] for r in late.where("batch = 3").collect()) == [1, 1, 1] and late.count() == 3
    assert len(merges) == 3  # none for the first batch, one for each later one


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_fresh_statistics_match_sql(spark, sample, scratch):
    from sitepulse.plans.daily_sql import FAULTS_AGAINST_EARLIER_DAYS_SQL
    from tests.helpers import assert_same, duck
    got = stream_jobs.stream_faults_fresh_statistics(spark, sf_dir(sample), root=scratch)
    assert_same(got.toPandas(), duck(sf_dir(sample)).execute(FAULTS_AGAINST_EARLIER_DAYS_SQL).fetchdf())


def _messages(spark, path):
    return {(r["batch"], r["key"]): r["value"] for r in spark.read.parquet(path).collect()}


def test_every_tick_sends_every_device(spark, split_dir, scratch):
    """Live mode: ticks go on without updates, and a restart changes no sent message."""
    import time
    devices = spark.read.parquet(f"{split_dir}/registered_things.parquet").count()
    original = stream_jobs._run

    def run_for_five_ticks(query):
        end = time.time() + 60
        while query.isActive and time.time() < end and (query.lastProgress is None or query.lastProgress["batchId"] < 5):
            time.sleep(0.2)
        query.stop()

    stream_jobs._run = run_for_five_ticks
    try:
        stream_jobs.send_live_snapshots(spark, split_dir, root=scratch, trigger={"processingTime": "1 second"})
    finally:
        stream_jobs._run = original
    sent = _messages(spark, f"{scratch}/sent")
    ticks = {batch for batch, _ in sent}
    assert len(ticks) >= 5 and len(sent) == devices * len(ticks)  # all updates came with the first tick
    forget_last_commit(scratch)
    got = stream_jobs.send_live_snapshots(spark, split_dir, root=scratch)
    again = _messages(spark, f"{scratch}/sent")
    assert all(again[k] == v for k, v in sent.items())
    published = stream_jobs.publish_device_snapshots(spark, split_dir, root=f"{scratch}/batch", max_files_per_trigger=1)
    assert rows(got, ["key", "topic", "value"]) == rows(published, ["key", "topic", "value"])
