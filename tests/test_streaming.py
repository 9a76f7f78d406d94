"""Streaming jobs against their batch counterparts, across a restart.

The smallest sample's feeds are cut into files by feed position; the jobs
drain the first files, stop, and resume from their checkpoints when the
last file arrives. The kept tables must then equal the batch jobs over the
whole tables.
"""

from __future__ import annotations

import math
import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq

from intensiva.operators import features, quality
from intensiva.sources.catalog import clinical_tables
from intensiva.streaming import jobs

FEEDS = ("chartevents", "labevents")


def _write_part(src_dir: str, feed_dir: str, name: str, part: int, parts: int) -> None:
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    table = table.sort_by("row_ord")
    n = table.num_rows
    lo, hi = n * part // parts, n * (part + 1) // parts
    os.makedirs(os.path.join(feed_dir, name), exist_ok=True)
    pq.write_table(table.slice(lo, hi - lo), os.path.join(feed_dir, name, f"part-{part}.parquet"))


def _same(got, want, key):
    a = {r[key]: r.asDict() for r in got.collect()}
    b = {r[key]: r.asDict() for r in want.collect()}
    assert set(a) == set(b)
    for k in a:
        for c, v in b[k].items():
            u = a[k][c]
            if isinstance(v, float) and u is not None:
                assert math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-9), (k, c, u, v)
            else:
                assert u == v, (k, c, u, v)


def test_streams_resume_and_match_batch(spark, tiny_dir):
    feed_dir = tempfile.mkdtemp(prefix="feeds-")
    out = tempfile.mkdtemp(prefix="streams-")
    for name in FEEDS:
        for part in (0, 1):
            _write_part(tiny_dir, feed_dir, name, part, 3)
    runs = {
        "lateness": lambda: jobs.stream_feed_lateness_by_hour(
            spark, feed_dir, os.path.join(out, "lateness"), max_files_per_trigger=1),
        "labs": lambda: jobs.stream_lab_statistics(
            spark, feed_dir, os.path.join(out, "labs"), max_files_per_trigger=1),
        "vitals": lambda: jobs.stream_first_vitals(
            spark, feed_dir, os.path.join(out, "vitals"), max_files_per_trigger=1),
    }
    for run in runs.values():
        run()
    for name in FEEDS:
        _write_part(tiny_dir, feed_dir, name, 2, 3)
    got = {k: run() for k, run in runs.items()}

    t = clinical_tables(spark, tiny_dir)
    _same(got["lateness"], quality.feed_lateness_by_hour(t.chartevents), "hour_start")
    _same(got["labs"], features.lab_statistics(t.labevents), "subject_id")
    # the batch job keeps patients with none of the items, as NULLs
    vitals = features.first_vitals(t.chartevents).where(
        "heart_rate IS NOT NULL OR respiratory_rate IS NOT NULL")
    _same(got["vitals"], vitals, "subject_id")


def test_lateness_counts_late_rows_in_any_batch_order(spark, tiny_dir):
    # the newest rows arrive first: nothing may be dropped as late
    feed_dir = tempfile.mkdtemp(prefix="feeds-")
    out = tempfile.mkdtemp(prefix="streams-")
    _write_part(tiny_dir, feed_dir, "chartevents", 1, 2)
    jobs.stream_feed_lateness_by_hour(spark, feed_dir, out)
    _write_part(tiny_dir, feed_dir, "chartevents", 0, 2)
    got = jobs.stream_feed_lateness_by_hour(spark, feed_dir, out)
    t = clinical_tables(spark, tiny_dir)
    _same(got, quality.feed_lateness_by_hour(t.chartevents), "hour_start")
    assert pc.sum(pq.read_table(os.path.join(tiny_dir, "chartevents.parquet"),
                                columns=["storetime"])["storetime"].is_valid()).as_py() == \
        sum(r["rows_stored"] for r in got.collect())


def test_keyed_table_keeps_newest_row_per_key_across_compactions(spark):
    from intensiva.streaming.tables import read_keyed, upsert
    table = tempfile.mkdtemp(prefix="keyed-")
    schema = "k long, v double, n long"
    batches = [
        [(1, 1.0, 1), (2, 2.0, 1)],
        [(1, 1.5, 2), (None, 9.0, 1)],
        [(3, 3.0, 1)],
        [(2, None, 2), (None, 8.0, 2)],
        [(1, 1.75, 3)],
    ]
    expected = {}
    for batch_id, rows in enumerate(batches):
        upsert(spark.createDataFrame(rows, schema), table, "k", batch_id, compact_every=2)
        # a batch replayed after a failure writes the same rows again
        if batch_id == 2:
            upsert(spark.createDataFrame(rows, schema), table, "k", batch_id, compact_every=2)
        expected.update({r[0]: r for r in rows})
    got = read_keyed(spark, table, spark.createDataFrame([], schema).schema, "k").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(expected.values(), key=repr)
    assert any(name.startswith("snapshot=") for name in os.listdir(table))


def test_ingest_drops_replays_across_a_restart(spark, tiny_dir):
    import pyarrow as pa
    feed_dir = tempfile.mkdtemp(prefix="feeds-")
    out = tempfile.mkdtemp(prefix="streams-")
    labs = pq.read_table(os.path.join(tiny_dir, "labevents.parquet")).sort_by("row_ord")
    n = labs.num_rows
    top = pc.max(labs["row_ord"]).as_py()
    # made-up replays: the first rows delivered again later with new positions
    replay = labs.slice(0, 5)
    replay = replay.set_column(replay.schema.get_field_index("row_ord"), "row_ord",
                               pa.array([top + 1 + i for i in range(5)], pa.int64()))
    os.makedirs(os.path.join(feed_dir, "labevents"))
    pq.write_table(labs.slice(0, n // 2), os.path.join(feed_dir, "labevents", "part-0.parquet"))
    jobs.stream_ingest_labevents(spark, feed_dir, out)
    pq.write_table(pa.concat_tables([labs.slice(n // 2), replay]),
                   os.path.join(feed_dir, "labevents", "part-1.parquet"))
    got = jobs.stream_ingest_labevents(spark, feed_dir, out)
    first = labs.to_pandas().sort_values("row_ord").drop_duplicates("labevent_id")
    assert got.count() == len(first)
    assert sorted(r[0] for r in got.select("row_ord").collect()) == sorted(first["row_ord"])


def test_icu_deaths_stream_matches_batch_in_any_arrival_order(spark, sample_dir):
    from intensiva.operators import cohorts
    feed_dir = tempfile.mkdtemp(prefix="feeds-")
    out = tempfile.mkdtemp(prefix="streams-")
    # stays arrive before their admissions for the first half of the feed
    _write_part(sample_dir, feed_dir, "icustays", 0, 2)
    _write_part(sample_dir, feed_dir, "admissions", 1, 2)
    jobs.stream_icu_deaths(spark, feed_dir, out)
    _write_part(sample_dir, feed_dir, "icustays", 1, 2)
    _write_part(sample_dir, feed_dir, "admissions", 0, 2)
    got = jobs.stream_icu_deaths(spark, feed_dir, out)
    t = clinical_tables(spark, sample_dir)
    want = cohorts.icu_deaths(t.admissions, t.icustays)
    ids = [r[0] for r in got.collect()]
    assert len(ids) == len(set(ids))
    assert len(ids) > 1
    assert sorted(ids) == sorted(r[0] for r in want.collect())
