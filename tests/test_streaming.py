"""Streaming jobs end equal to the batch jobs, whatever the arrival order, across restarts."""

import os

from builders import T, build, catalog, header, line, money
from promolens.plans.analysis import PromoAnalysis
from promolens.sources.tables import SCHEMAS
from promolens.streaming.event_day import EventDayKpiStream
from promolens.streaming.funding import FundingLedgerStream


def _tables(spark):
    cat = catalog(f"P,1,Camp,,,,{T},Ejecutado", f"Q,2,Other,,,,{T},Ejecutado")
    lines = [
        line(1, 1, 0, 10, "Drinks", 10, 1, 2, product_ref=501),
        line(1, 1, 0, 10, "Drinks", 10, 1, 2, product_ref=501),  # a repeated row counts twice
        line(2, 1, 0, 10, "Drinks", 20, 2, 0, product_ref=501),
        line(3, 1, 1, 10, "Drinks", 30, 3, 0, product_ref=501),  # line dated the day after its header
        line(4, 2, 0, 10, "Snacks", 40, 4, 4, product_ref=502),
        line(5, 2, 0, 10, "Snacks", 50, 5, None, country="mx"),
    ]
    headers = [header(1, 7, 0), header(1, 7, 0), header(2, None, 0), header(3, 8, 0), header(4, 9, 0)]
    return cat, lines, headers


def _write_batches(spark, folder, name, batches):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(os.path.join(folder, f"part-{i:03d}"))
    return folder


def test_event_day_kpis_with_late_headers_and_restart(spark, scratch):
    cat, lines, headers = _tables(spark)
    tables = build(spark, cat, lines, headers)
    run = PromoAnalysis(spark, tables)
    expected = sorted(run.impact_kpis().collect())

    lines_dir = f"{scratch}/in/lines"
    headers_dir = f"{scratch}/in/headers"
    _write_batches(spark, lines_dir, "order_lines", [lines[:3], lines[3:]])
    os.makedirs(headers_dir, exist_ok=True)
    state, out, ckpt = f"{scratch}/state", f"{scratch}/out", f"{scratch}/ckpt"

    job = EventDayKpiStream(spark, run.due(), state, out, ckpt)
    job.start(f"{lines_dir}/*", f"{headers_dir}/*", max_files=1).awaitTermination()
    # Headers arrive only after every line; the query is stopped and restarted from its checkpoint.
    _write_batches(spark, headers_dir, "order_headers", [headers[:2], headers[2:]])
    job = EventDayKpiStream(spark, run.due(), state, out, ckpt)
    job.start(f"{lines_dir}/*", f"{headers_dir}/*", max_files=1).awaitTermination()
    assert sorted(job.result().collect()) == expected
    # A third start with no new files changes nothing.
    job.start(f"{lines_dir}/*", f"{headers_dir}/*", max_files=1).awaitTermination()
    assert sorted(job.result().collect()) == expected


def test_funding_stream_with_late_bookings_and_restart(spark, scratch):
    import datetime as dt

    cat, lines, headers = _tables(spark)
    tables = build(spark, cat, lines, headers)
    run = PromoAnalysis(spark, tables)
    start = dt.datetime.combine(T, dt.time(6, 0), tzinfo=dt.timezone.utc)
    ledger = [
        (1, 501, start, money(2), "GROWTH DESK"),
        (1, 501, start, money(2), "GROWTH DESK"),
        (4, 502, start + dt.timedelta(hours=3), money(4), "Maker"),
        (4, 502, start - dt.timedelta(minutes=1), money(9), "Maker"),
        (2, 501, start + dt.timedelta(hours=5), money(1), None),
    ]
    expected_tables = build(spark, cat, lines, headers, ledger=ledger)
    expected = sorted(PromoAnalysis(spark, expected_tables).funding_split().collect())

    folder = f"{scratch}/ledger"
    _write_batches(spark, folder, "discount_ledger", [ledger[:2]])
    state, out, ckpt = f"{scratch}/state", f"{scratch}/out", f"{scratch}/ckpt"
    job = FundingLedgerStream(spark, run.due(), run.lines(), state, out, ckpt)
    job.start(f"{folder}/*", max_files=1).awaitTermination()
    # Late bookings land days later, in new files; the restarted query picks them up once.
    spark.createDataFrame(ledger[2:], SCHEMAS["discount_ledger"]).coalesce(1).write.parquet(f"{folder}/part-001")
    job = FundingLedgerStream(spark, run.due(), run.lines(), state, out, ckpt)
    job.start(f"{folder}/*", max_files=1).awaitTermination()
    assert sorted(job.result().collect()) == expected


def test_totals_replace_a_repeated_batch_and_stay_small(spark, scratch):
    """A batch that runs again after a crash counts once, and old versions make room."""
    from promolens.streaming.totals import CampaignTotals
    from promolens.streaming.versions import KEPT

    due = spark.createDataFrame([("a",), ("b",)], "campaign_id string")
    changes = lambda n: spark.createDataFrame([("a", n), ("a", 1), ("gone", 5)], "campaign_id string, n bigint")
    totals = CampaignTotals(spark, due, f"{scratch}/totals", {"n": "bigint"})
    assert sorted(map(tuple, totals.read().collect())) == [("a", 0), ("b", 0)]
    for batch in range(4):
        totals.add(changes(10), batch)
    again = CampaignTotals(spark, due, f"{scratch}/totals", {"n": "bigint"})  # a restarted query repeats batch 3
    again.add(changes(20), 3)
    assert sorted(map(tuple, again.read().collect())) == [("a", 3 * 11 + 21), ("b", 0)]
    for batch in range(4, 9):
        again.add(changes(0), batch)
    assert sorted(map(tuple, again.read().collect())) == [("a", 3 * 11 + 21 + 5), ("b", 0)]
    assert len(os.listdir(f"{scratch}/totals")) == 2 * KEPT


def test_unfinished_version_is_ignored(spark, scratch):
    from promolens.streaming.versions import VersionedTable

    table = VersionedTable(spark, f"{scratch}/t")
    assert table.read() is None
    table.write(spark.range(2), 1)
    os.makedirs(f"{scratch}/t/version=000000000009-1-ab")
    assert table.read().count() == 2 and table.read(before=1) is None


def test_streams_equal_batch_results(spark, sf001):
    """The whole sample tables, read as streams to their end."""
    from promolens import jobs

    for live, batch in ((jobs.stream_event_day_kpis, jobs.impact_kpis), (jobs.stream_funding_ledger, jobs.funding_split)):
        expected = batch(spark, sf001)
        got = live(spark, sf001)
        assert got.dtypes == expected.dtypes
        assert sorted(got.collect()) == sorted(expected.collect())
