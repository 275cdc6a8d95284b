"""Streams end where the batch jobs do: after the whole landing has arrived,
in pieces and across a restart, each stream's table equals its batch query."""

from __future__ import annotations

import os
import tempfile
from collections import Counter
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from placeflow import schemas
from placeflow.operators import bikes
from placeflow.plans import queries as Q
from placeflow.session import new_work_dir
from placeflow.sources.landed import Landed
from placeflow.streaming import jobs as streams
from placeflow.streaming.log import BatchLog
from tests import duck, model
from tests.conftest import data_dir

FOLDER = "odd"


def _land_in_pieces(src: str, pieces: int, repeat_first: bool = False) -> tuple[str, list[str]]:
    """Copy a landed table into ``pieces`` files in table order, in a new folder
    that starts empty; returns the folder and the files to move in, in order.
    With ``repeat_first`` a last file repeats the first piece exactly."""
    table = pq.read_table(src)
    staging = tempfile.mkdtemp(prefix="placeflow-staging-")
    step = -(-table.num_rows // pieces)
    files = []
    for i in range(pieces):
        path = os.path.join(staging, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        files.append(path)
    if repeat_first:
        path = os.path.join(staging, f"part-{pieces:03d}.parquet")
        pq.write_table(table.slice(0, step), path)
        files.append(path)
    return tempfile.mkdtemp(prefix="placeflow-landing-"), files


def _arrive(landing: str, files: list[str]) -> None:
    for f in files:
        os.link(f, os.path.join(landing, os.path.basename(f)))


def test_weather_latest_across_a_restart(spark):
    """Half the files, stop, the rest plus a repeat of the first piece: the
    current table equals the batch result and repeats count once."""
    src = Landed(spark, data_dir(FOLDER)).path("weather_payloads")
    landing, files = _land_in_pieces(src, 4, repeat_first=True)
    out = new_work_dir(spark, "weather_restart")
    ckpt = f"{out}/_checkpoint"
    for part in (files[:2], files[2:]):
        _arrive(landing, part)
        frame = streams.landing_stream(spark, landing, schemas.WEATHER_PAYLOADS, max_files_per_trigger=1)
        streams.start_weather_latest(frame, out, ckpt).awaitTermination()
    got = duck.spark_rows(streams.read_weather_latest(spark, out))
    exp = duck.spark_rows(Q.latest_weather_reading(spark, data_dir(FOLDER)))
    assert got == exp


def test_page_records_across_a_restart(spark):
    src = Landed(spark, data_dir(FOLDER)).path("city_pages")
    landing, files = _land_in_pieces(src, 3)
    out = new_work_dir(spark, "pages_restart")
    ckpt = f"{out}/_checkpoint"
    for part in (files[:1], files[1:]):
        _arrive(landing, part)
        frame = streams.landing_stream(spark, landing, schemas.CITY_PAGES, max_files_per_trigger=1)
        streams.start_page_records(frame, out, ckpt).awaitTermination()
    got = duck.spark_rows(streams.read_page_records(spark, out))
    exp = duck.spark_rows(Q.city_scrape(spark, data_dir(FOLDER)))
    assert got == exp
    quarantined = spark.read.parquet(f"{out}/quarantine")
    assert quarantined.count() == Q.rejected_city_rows(spark, data_dir(FOLDER)).count()


def test_detail_capacity_stream(spark):
    d = data_dir(FOLDER)
    landed = Landed(spark, d)
    exp = duck.spark_rows(bikes.detail_capacity(bikes.latest_details(landed.detail_payloads())))
    assert duck.spark_rows(Q.detail_stream_capacity(spark, d)) == exp


@pytest.mark.parametrize(
    "stream, batch",
    [("weather_stream_city_upsert", "weather_enrichment"), ("detail_stream_city_upsert", "bike_enrichment")],
)
def test_city_upserts_end_as_batch_updates(spark, stream, batch):
    d = data_dir(FOLDER)
    assert duck.spark_rows(getattr(Q, stream)(spark, d)) == duck.spark_rows(getattr(Q, batch)(spark, d))


def test_hourly_state_temperature(spark):
    d = data_dir(FOLDER)
    pages = model.load(d, "city_pages")
    states_at = {}
    for _, _, _, state, _, lat, lon in model.records(model.table_rows(pages)):
        states_at.setdefault((lat, lon), set()).add(state)
    acc = {}
    for lat, lon, fetched_at, temp_f, reason in model.weather_rows(model.load(d, "weather_payloads")):
        if reason is not None:
            continue
        hour = fetched_at.replace(minute=0, second=0, microsecond=0)
        for state in states_at.get((lat, lon), ()):
            acc.setdefault((state, hour), []).append(temp_f)
    exp = Counter(duck._norm((s, h, sum(v) / len(v), len(v))) for (s, h), v in acc.items())
    got = duck.spark_rows(Q.hourly_state_temperature(spark, d))
    assert got == exp


def test_weather_city_upsert_across_a_restart(spark):
    d = data_dir(FOLDER)
    landed = Landed(spark, d)
    landing, files = _land_in_pieces(landed.path("weather_payloads"), 4, repeat_first=True)
    out = new_work_dir(spark, "weather_upsert_restart")
    ckpt = f"{out}/_checkpoint"
    for part in (files[:2], files[2:]):
        _arrive(landing, part)
        frame = streams.landing_stream(spark, landing, schemas.WEATHER_PAYLOADS, max_files_per_trigger=1)
        streams.start_weather_city_upsert(frame, landed.city_pages(), landed.city_bike(), out, ckpt).awaitTermination()
    got = duck.spark_rows(streams.read_weather_city_table(spark, out))
    assert got == duck.spark_rows(Q.weather_enrichment(spark, d))


def test_detail_capacity_across_a_restart(spark):
    """Details in five batches with a stop in between, the first ones repeated, and made-up
    details of one time whose bodies differ, the greatest in the middle."""
    landed = Landed(spark, data_dir(FOLDER))
    landing, files = _land_in_pieces(landed.path("detail_payloads"), 4, repeat_first=True)
    table = pq.read_table(files[0])
    last = max(r["fetched_at"] for f in files for r in pq.read_table(f).to_pylist())
    for k, slots in enumerate((3, 9, 4)):
        body = '{"network": {"stations": [{"empty_slots": %d}]}}' % slots
        row = {"network_id": "tied", "fetched_at": last, "body": body}
        pq.write_table(pa.concat_tables([pq.read_table(files[k]), pa.Table.from_pylist([row], table.schema)]), files[k] + "x")
        files[k] += "x"
    out = new_work_dir(spark, "details_restart")
    for part in (files[:2], files[2:]):
        _arrive(landing, part)
        frame = streams.landing_stream(spark, landing, schemas.DETAIL_PAYLOADS, max_files_per_trigger=1)
        rows = spark.read.schema(schemas.DETAIL_PAYLOADS).parquet(landing)
        streams.start_detail_capacity(frame, rows, out, f"{out}/_checkpoint").awaitTermination()
    got = streams.read_detail_capacity(spark, out)
    assert [r.capacity for r in got.where("network_id = 'tied'").collect()] == [9]
    assert duck.spark_rows(got) == duck.spark_rows(bikes.detail_capacity(bikes.latest_details(rows)))


def test_batch_log_keeps_few_folders(spark):
    def merge(rows):
        return rows.groupBy("k").agg(F.sum("n").alias("n"))

    log = BatchLog(spark, new_work_dir(spark, "log"), "k int, n bigint", merge, fan_in=2)
    assert log.read().count() == 0
    for batch in [*range(7), 6, 7, 7, 8]:
        log.write(batch, spark.createDataFrame([(1, 10**batch), (batch, 0)], "k int, n bigint"))
        assert {r.k: r.n for r in log.read(before=batch).collect()}.get(1, 0) == int("0" + "1" * batch)
    assert {r.k: r.n for r in log.read().collect()}[1] == 111_111_111
    assert [p.rsplit("/", 2)[1:] for p in log.folders()] == [["level=3", "from=000000000"], ["level=0", "from=000000008"]]
    assert len(log.folders(before=7)) == 3
    with pytest.raises(FileNotFoundError):
        log.folders(before=12)


def test_only_days_of_the_batch_are_looked_up(spark):
    days = [date(2026, 5, 1), date(2026, 5, 2), date(2026, 7, 9)]
    log = streams.reading_log(spark, new_work_dir(spark, "days"))
    row = (days[0], 1.0, 2.0, None, "x", 3.0)
    written = log.write(0, spark.createDataFrame([row], log.schema))
    plan = written.where(streams._within(days))._jdf.queryExecution().executedPlan().toString()
    assert "Or(And(GreaterThanOrEqual(day,2026-05-01),LessThanOrEqual(day,2026-05-02))" in plan
