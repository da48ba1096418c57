"""Jobs over a warehouse folder: idempotence, gating and stream/batch agreement."""

import datetime as dt
import os
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from compare import diff
from tillcast.operators import dimensions as DIM
from tillcast.operators import quality as Q
from tillcast.operators import weather as W
from tillcast.plans import jobs as J
from tillcast.schemas import MART, STAGING_SALES
from tillcast.session import read_table

NOW = dt.datetime(2024, 5, 1, 2, 0, 0)


def fresh_warehouse() -> J.Warehouse:
    return J.Warehouse(tempfile.mkdtemp(prefix="tillcast-wh-"))


def rows_of(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def small(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    return {n: read_table(spark, folder, n) for n in ["receipt_lines", "shops", "weather_payloads", "city_aliases",
                                                      "mart_snapshot", "goods", "shop_feed"]}


def test_nightly_rerun_and_multi_day_equal_single_days(spark, small):
    lines = small["receipt_lines"].where(F.col("store_id").isNotNull())
    a, b = fresh_warehouse(), fresh_warehouse()
    for day in ["2024-04-14", "2024-04-15", "2024-04-15"]:
        J.sales_transform_job(spark, lines, small["shops"], a, day, "x", NOW)
    J.sales_transform_job(spark, lines, small["shops"], b, ["2024-04-14", "2024-04-15"], "x", NOW)
    ods_a = J.read_ods_sales(spark, a).drop("etl_batch_id")
    ods_b = J.read_ods_sales(spark, b).drop("etl_batch_id")
    assert ods_a.count() == lines.where(F.to_date("transaction_date").isin("2024-04-14", "2024-04-15")).count()
    assert not diff(rows_of(ods_a), rows_of(ods_b))
    mart_cols = [c for c in MART.fieldNames() if not c.startswith("etl_")]
    assert not diff(rows_of(J.read_mart(spark, a).select(mart_cols)), rows_of(J.read_mart(spark, b).select(mart_cols)))
    before = rows_of(J.read_ods_sales(spark, a))
    J.sales_transform_job(spark, lines, small["shops"], a, "2030-01-01", "x", NOW)
    assert not diff(before, rows_of(J.read_ods_sales(spark, a)))


def test_failed_check_blocks_the_mart_after_storing_results(spark, small):
    wh = fresh_warehouse()
    bad = spark.createDataFrame([("T1", None, 1, 1, D("1.00"), dt.datetime(2024, 4, 15, 10))] * 2,
                                "transaction_id string, store_id int, product_id int, quantity int, "
                                "unit_price decimal(10,2), transaction_date timestamp_ntz")
    lines = small["receipt_lines"].select(*STAGING_SALES.fieldNames()[:6]).unionByName(bad)
    with pytest.raises(Q.ChecksFailed) as err:
        J.sales_transform_job(spark, lines, small["shops"], wh, "2024-04-15", "x", NOW)
    assert err.value.failed == ["null_store_ids"]
    results = spark.read.parquet(wh.check_results).where("check_name = 'null_store_ids'").first()
    assert results.actual_value >= 2 and results.passed is False
    assert J.read_mart(spark, wh).count() == 0
    statuses = {r.status for r in spark.read.parquet(wh.run_log + "/events").collect()}
    assert statuses == {"STARTED", "FAILED"}


def test_weather_ingest_rerun_adds_nothing_and_purge_is_stable(spark, small):
    wh = fresh_warehouse()
    first = J.weather_ingestion_job(spark, small["weather_payloads"], wh, NOW).count()
    archived = spark.read.text(wh.archive).count()
    again = J.weather_ingestion_job(spark, small["weather_payloads"], wh, NOW).count()
    assert first == again == W.stage_readings(small["weather_payloads"], NOW).count()
    assert spark.read.text(wh.archive).count() == archived == first
    once = rows_of(J.purge_staged_readings(spark, wh, "2024-04-30"))
    twice = rows_of(J.purge_staged_readings(spark, wh, "2024-04-30"))
    assert not diff(once, twice)
    assert once and all(r[9] >= dt.datetime(2024, 3, 31) for r in once)


def files_of(folder):
    return {os.path.join(top, name): os.stat(os.path.join(top, name)).st_mtime_ns for top, _, names in os.walk(folder) for name in names}


def test_broken_purge_leaves_kept_files_as_they_were(spark, small, monkeypatch):
    wh = fresh_warehouse()
    J.stage_weather(spark, small["weather_payloads"], wh, NOW, archive=False)
    os.makedirs(f"{wh.weather_raw}/reading_date=2024-01-02", exist_ok=True)
    before = files_of(wh.weather_raw)
    kept = {path: time for path, time in before.items() if path.partition("reading_date=")[2][:10] >= "2024-03-31"}
    run, calls = spark.sql, []

    def breaks(statement, *args, **named):
        calls.append(statement)
        if sum("DROP PARTITION" in call for call in calls) > 2:
            raise RuntimeError("stopped")
        return run(statement, *args, **named)

    monkeypatch.setattr(spark, "sql", breaks)
    with pytest.raises(RuntimeError):
        J.purge_staged_readings(spark, wh, "2024-04-30")
    monkeypatch.undo()
    halfway = files_of(wh.weather_raw)
    assert kept.items() <= halfway.items() and len(halfway) < len(before)
    J.purge_staged_readings(spark, wh, "2024-04-30")
    after = files_of(wh.weather_raw)
    assert kept and {p: t for p, t in after.items() if "reading_date=" in p} == kept
    assert min(name for name in os.listdir(wh.weather_raw) if name.startswith("reading_date=")) >= "reading_date=2024-03-31"


def made_up_document(city, day, hour, temperature, condition="Rain", text=""):
    """A made-up landed document; ``text`` makes its body differ."""
    body = (f'{{"name": "{city}", "main": {{"temp": {temperature}, "humidity": {hour}}}, "weather": [{{"main": "{condition}"}}], '
            f'"_metadata": {{"extraction_timestamp": "2024-{day}T{hour:02d}:30:00Z"}}}}{text}')
    return (f"{day}-{hour}-{temperature}-{len(text)}", "key", body)


def test_late_readings_join_days_that_were_purged(spark, monkeypatch):
    aliases = spark.createDataFrame([("velmora", "Velmora")], "alias string, city_name string")
    first = [made_up_document("velmora", "01-10", 5, 1.5), made_up_document("Velmora", "01-10", 6, 2.5, "Snow"), made_up_document("velmora", "04-20", 7, 9)]
    second = [made_up_document("Velmora", "01-10", 9, 8.01, "Snow"), first[0], first[2], made_up_document("velmora", "04-20", 8, 4, "Fog")]
    table = lambda rows: spark.createDataFrame(rows, "payload_id string, object_key string, body string")
    whole, wh = fresh_warehouse(), fresh_warehouse()
    expected = rows_of(J.weather_job(spark, table(first + second), whole, aliases, "2024-04-30", NOW))
    J.weather_job(spark, table(first), wh, aliases, "2024-04-30", NOW)

    written = J.WH.rewrite_partitions_safely
    monkeypatch.setattr(J.WH, "rewrite_partitions_safely", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
    with pytest.raises(RuntimeError):  # the day's sums are stored, the daily table isn't written
        J.weather_job(spark, table(second), wh, aliases, "2024-04-30", NOW)
    monkeypatch.setattr(J.WH, "rewrite_partitions_safely", written)
    for batch in (second, second, first):
        got = J.weather_job(spark, table(batch), wh, aliases, "2024-04-30", NOW)
        assert not diff(rows_of(got), expected)
    days = {(r.date.month, r.measurements_count, r.dominant_weather, r.avg_temperature) for r in got.collect()}
    assert days == {(1, 3, "Snow", D("4.00")), (4, 2, "Fog", D("6.50"))}
    coverage = {r.date.month: (r.archived_documents, r.staged_readings) for r in J.weather_coverage(spark, wh, aliases).collect()}
    assert coverage == {1: (3, 0), 4: (2, 2)}


def test_rollup_reads_only_new_loads(spark, monkeypatch):
    aliases = spark.createDataFrame([], "alias string, city_name string")
    table = lambda rows: spark.createDataFrame(rows, "payload_id string, object_key string, body string")
    wh, seen, summed = fresh_warehouse(), [], W.day_parts
    monkeypatch.setattr(W, "day_parts", lambda readings: seen.append(readings.count()) or summed(readings))
    for hour in (5, 6, 7):
        J.weather_job(spark, table([made_up_document("Velmora", "04-20", hour, hour)]), wh, aliases, "2024-04-30", NOW)
    assert seen == [1, 1, 1]
    assert J.read_weather_daily(spark, wh).first().measurements_count == 3


def test_daily_report_without_rows_is_no_data(spark, small):
    status = J.daily_report_job(spark, small["mart_snapshot"], "2031-01-01", fresh_warehouse())
    assert status.status == "no_data" and status.rows == 0


def test_conflicting_dimension_changes_fail_by_default(spark, small):
    feed = spark.createDataFrame(
        [(1, "A", 1, "X", None, None, True, dt.datetime(2024, 1, 1)),
         (1, "B", 1, "X", None, None, True, dt.datetime(2024, 1, 1))],
        "store_id int, store_name string, city_id int, city_name string, store_type string, opening_date date, "
        "is_active boolean, changed_at timestamp_ntz")
    with pytest.raises(DIM.ConflictingChanges):
        DIM.sync_dimension(small["shops"], feed, DIM.STORES_SPEC, NOW)
    result, rejected = DIM.sync_dimension(small["shops"], feed, DIM.STORES_SPEC, NOW, on_conflict="set_aside")
    assert rejected.count() == 2 and result.where("store_id = 1").first().store_name == \
        small["shops"].where("store_id = 1").first().store_name


def test_sequential_changes_equal_first_insert_then_last_update(spark, small):
    t = dt.datetime(2024, 1, 1)
    feed = spark.createDataFrame(
        [(99, "new", 5, "X", "discount", dt.date(2020, 1, 1), None, t),
         (99, "renamed", 6, "Y", None, dt.date(2021, 1, 1), True, t + dt.timedelta(days=1)),
         (99, None, 6, "Y", None, None, True, t + dt.timedelta(days=2))],
        "store_id int, store_name string, city_id int, city_name string, store_type string, opening_date date, "
        "is_active boolean, changed_at timestamp_ntz")
    result, rejected = DIM.sync_dimension(small["shops"], feed, DIM.STORES_SPEC, NOW)
    r = result.where("store_id = 99").first()
    assert (r.store_name, r.city_id, r.city_name, r.store_type, r.opening_date, r.is_active) == \
        ("renamed", 5, "Y", None, dt.date(2020, 1, 1), None)
    assert rejected.first().reject_reason == "missing_name"


def test_weather_chain_from_landed_files(spark, small):
    base = tempfile.mkdtemp(prefix="tillcast-landing-")
    made_up = [  # made-up landed documents, one pretty-printed and one broken
        ("weather/year=2024/month=04/day=29/hour=10/a.json",
         '{"name": "velmora", "main": {"temp": 10.5, "humidity": 60, "pressure": 1000},\n'
         ' "weather": [{"main": "Rain", "description": "rain"}],\n'
         ' "_metadata": {"extraction_timestamp": "2024-04-29T10:00:00Z"}}'),
        ("weather/year=2024/month=04/day=29/hour=11/b.json", '{"name": "Velmora", "main": {"temp": 11.5'),
    ]
    for key, body in made_up:
        path = os.path.join(base, key)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(body)
    wh = fresh_warehouse()
    aliases = spark.createDataFrame([("velmora", "Velmora")], "alias string, city_name string")
    daily = J.weather_job(spark, J.landed_payloads(spark, base), wh, aliases, "2024-04-30", NOW).collect()
    assert [(r.city_name, r.date, r.avg_temperature, r.dominant_weather, r.measurements_count) for r in daily] == \
        [("Velmora", dt.date(2024, 4, 29), D("10.50"), "Rain", 1)]
    reasons = {r.reason for r in spark.read.parquet(wh.quarantine).collect()}
    assert reasons == {"invalid_json"}
    again = J.weather_job(spark, J.landed_payloads(spark, base), wh, aliases, "2024-04-30", NOW).collect()
    assert len(again) == 1 and J.read_readings(spark, wh).count() == 1


def test_weather_backfill_rewrites_only_matching_dates(spark, small):
    wh = fresh_warehouse()
    J.seed_table(small["mart_snapshot"], wh.mart, "report_date", MART)
    weather = spark.createDataFrame(
        [(dt.date(2024, 1, 1), "Velmora", D("1.00"), D("0.00"), D("2.00"), 50, D("0.00"), "Snow")],
        "date date, city_name string, avg_temperature decimal(5,2), min_temperature decimal(5,2), "
        "max_temperature decimal(5,2), avg_humidity int, total_precipitation decimal(6,2), dominant_weather string")
    before = {(r.report_date, r.store_id): r for r in J.read_mart(spark, wh).collect()}
    days = J.backfill_weather_job(spark, wh, weather, NOW)
    assert days == [dt.date(2024, 1, 1)]
    after = {(r.report_date, r.store_id): r for r in J.read_mart(spark, wh).collect()}
    assert after.keys() == before.keys()
    for k, r in after.items():
        if k[0] == dt.date(2024, 1, 1) and r.city_name == "Velmora":
            assert (r.weather_condition, r.avg_temperature_c, r.etl_updated_at) == ("Snow", D("1.00"), NOW)
        else:
            assert r == before[k]
    J.backfill_weather_job(spark, wh, weather, NOW)
    assert {(r.report_date, r.store_id): r for r in J.read_mart(spark, wh).collect()} == after


def test_run_log_replay_adds_nothing(spark, data_dir):
    from tillcast.sources import run_log
    events = read_table(spark, os.path.join(data_dir, "sf0.001"), "task_events")
    root = tempfile.mkdtemp(prefix="tillcast-log-")
    run_log.append_events(spark, events, root)
    first = run_log.read_events(spark, root).count()
    run_log.append_events(spark, events, root)
    assert run_log.read_events(spark, root).count() == first
    rejected = spark.read.parquet(root + "/rejected")
    assert rejected.count() == events.count() - first
    assert rejected.where(F.size("violations") == 0).count() == 0


def test_unparsable_csv_lines_are_set_aside(spark):
    base = tempfile.mkdtemp(prefix="tillcast-csv-")
    os.makedirs(base + "/in")
    with open(base + "/in/part.csv", "w", encoding="utf-8") as fh:  # made-up export with one broken line
        fh.write("transaction_id,store_id,product_id,quantity,unit_price,transaction_date\n"
                 "T1,1,10,2,3.50,2024-04-15 10:00:00\n"
                 "T2,not-a-number,10,2,3.50,2024-04-15 11:00:00\n"
                 ",2,11,,1.25,2024-04-16 09:30:00\n")
    staged, rejected = J.sales_staging_load_job(spark, base + "/in", base + "/staging", NOW, "b1")
    got = sorted(((r.transaction_id or ""), r.store_id, r.quantity) for r in staged.collect())
    assert got == [("", 2, None), ("T1", 1, 2)]
    assert staged.where(F.col("transaction_id").isNull()).count() == 1
    assert [r.transaction_id for r in rejected.collect()] == ["T2"]


def test_mart_job_rerun_leaves_the_same_mart(spark, small):
    from tillcast.operators import sales as SS
    wh = fresh_warehouse()
    clean = SS.clean_sales(small["receipt_lines"], "s", "b", NOW)
    weather = W.daily_weather(W.stage_readings(small["weather_payloads"], NOW), small["city_aliases"])
    first = rows_of(J.sales_weather_mart_job(spark, clean, small["shops"], small["goods"], weather, wh, NOW))
    later = dt.datetime(2024, 5, 2, 2, 0, 0)
    second = J.sales_weather_mart_job(spark, clean, small["shops"], small["goods"], weather, wh, later)
    assert not diff(first, rows_of(second.withColumn("etl_updated_at", F.lit(NOW))))
    assert second.where(F.col("etl_updated_at") != F.lit(later)).count() == 0


def test_mart_revenue_equals_cleaned_revenue_of_active_stores(spark, data_dir):
    from tillcast.plans import queries as QQ
    folder = os.path.join(data_dir, "sf0.01")
    mart_total = QQ.sales_weather_mart(spark, folder).agg(F.sum("total_sales")).first()[0]
    active = read_table(spark, folder, "shops").where(F.coalesce(F.col("is_active"), F.lit(False)))
    lines_total = (QQ.clean_sales(spark, folder).join(active.select("store_id"), "store_id", "left_semi")
                   .agg(F.sum("total_amount")).first()[0])
    assert mart_total == lines_total
