"""Upkeep jobs on small tables: what they change, what they leave, and reruns."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from compare import diff
from tillcast.operators import quality as Q
from tillcast.plans import jobs as J
from tillcast.plans import upkeep as U
from tillcast.schemas import MART, PRODUCTS, STAGING_SALES, STORES
from tillcast.session import read_table
from tillcast.sources import warehouse as WH

NOW = dt.datetime(2024, 5, 1, 2)
DAY = dt.date(2024, 4, 10)


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture
def wh(tmp_path):
    return J.Warehouse(str(tmp_path / "warehouse"))


def stores(spark):
    return spark.createDataFrame([(7, "Corner", 1, "Velmora", "discount", DAY, True, NOW, NOW),
                                  (8, "Harbour", 1, "Velmora", "discount", DAY, None, NOW, NOW)], STORES)


def products(spark):
    return spark.createDataFrame([(500, "Tea", "Drinks", None, D("3.00"), True, NOW, NOW)], PRODUCTS)


def aliases(spark):
    return spark.createDataFrame([("velmora", "Velmora")], "alias string, city_name string")


def line(receipt, day, imported, quantity=2, store=7, source="a.csv"):
    return (receipt, store, 500, quantity, D("3.00"), dt.datetime(2024, 4, day, 12), imported, source, "batch")


def reading(city, day, hour, temperature, landed, text=""):
    body = (f'{{"name": "{city}", "main": {{"temp": {temperature}}}, '
            f'"_metadata": {{"extraction_timestamp": "2024-04-{day:02d}T{hour:02d}:30:00Z"}}}}{text}')
    return (f"{city}-{day}-{hour}-{landed}", f"key/{day}/{hour}", body, landed)


PAYLOADS = "payload_id string, object_key string, body string, landed_at timestamp_ntz"


def test_repair_rebuilds_late_days_only(spark, wh):
    early, late = dt.datetime(2024, 4, 12), dt.datetime(2024, 4, 30, 3)
    staged = spark.createDataFrame(
        [line("r1", 10, early), line("r2", 10, late), line("r3", 11, early), line("r4", 12, None), line("r5", 13, early)],
        STAGING_SALES)
    payloads = spark.createDataFrame([reading("velmora", 13, 5, 9.5, late), reading("velmora", 12, 5, 1, early),
                                      reading("velmora", 12, 5, 1, late)], PAYLOADS)
    old = [(dt.date(2024, 4, d), 1, "Velmora", 7, "Old name", D("1.00"), 1, D("1.00"), 1, "x", None, None, None, None,
            None, "Snow", NOW, NOW) for d in (10, 11)]
    J.seed_table(spark.createDataFrame(old, MART), wh.mart, "report_date", MART)
    args = (spark, staged, payloads, stores(spark), products(spark), aliases(spark), wh, dt.datetime(2024, 4, 30, 2), NOW)
    mart = {r.report_date.day: r for r in U.late_data_repair_job(*args).collect()}
    assert sorted(mart) == [10, 11, 13]
    assert (mart[10].total_sales, mart[10].store_name, mart[10].weather_condition) == (D("12.00"), "Old name", None)
    assert mart[11].total_sales == D("1.00") and mart[11].weather_condition == "Snow"
    assert (mart[13].total_sales, mart[13].store_name, mart[13].avg_temperature_c) == (D("6.00"), "Corner", D("9.50"))
    assert {r.sale_date.day for r in spark.read.parquet(wh.ods_sales).collect()} == {10, 13}
    again = {r.report_date.day: r for r in U.late_data_repair_job(*args).collect()}
    assert again == mart


def test_removed_copies_keep_their_import(spark, wh):
    first, second = dt.datetime(2024, 4, 11), dt.datetime(2024, 4, 12)
    staged = spark.createDataFrame(
        [line("r1", 10, second, source="again.csv"), line("r1", 10, first), line("r1", 10, first),
         line("r1", 10, None, source=None), line("r1", 10, first, quantity=3), line(None, 10, None)], STAGING_SALES)
    cleaned = U.resent_line_cleanup_job(spark, staged, wh)
    assert sorted((r.transaction_id or "", r.quantity, r.copies, r.first_imported_at) for r in cleaned.collect()) == \
        [("", 2, 1, None), ("r1", 2, 4, first), ("r1", 3, 1, first)]
    removed = spark.read.parquet(wh.path("staging/sales_removed_copies"))
    assert sorted((r._source_file or "", r._imported_at, r.removed) for r in removed.collect()) == \
        [("", None, 1), ("a.csv", first, 1), ("again.csv", second, 1)]


@pytest.mark.parametrize("hashes_sent", [U.HASHES_SENT, 0])
def test_only_repeated_lines_are_compared(spark, wh, monkeypatch, hashes_sent):
    compared, line_copies = [], U.S.line_copies
    monkeypatch.setattr(U, "HASHES_SENT", hashes_sent)
    monkeypatch.setattr(U.S, "line_copies", lambda lines: compared.append(lines.count()) or line_copies(lines))
    at = dt.datetime(2024, 4, 11)
    staged = spark.createDataFrame([line("r1", 10, at), line("r1", 10, at), line(None, 10, None), *(line(f"s{i}", 10, at) for i in range(5))], STAGING_SALES)
    cleaned = U.resent_line_cleanup_job(spark, staged, wh).collect()
    assert compared == [2] and sorted(r.copies for r in cleaned) == [1] * 6 + [2]


@pytest.mark.parametrize(("expected", "operator", "passed"), [
    ((3, "b"), "eq", True), ((3, "a"), "gt", True), ((3, "c"), "LT", True), ((2, "z"), "gte", True), ((3, "c"), "gte", False),
    (((3, "a"), (3, "b")), "between", True), ((3, 4), "lt", False), ((3,), "eq", False), (3, "eq", False)])
def test_rows_compare_by_their_first_difference(spark, expected, operator, passed):
    metric = Q.Metric("row", expected, operator, rows=spark.createDataFrame([(3, "b")], "n int, t string"))
    assert Q.assert_metrics(spark, None, [metric]).first().passed is passed


def test_rebuild_sums_to_the_stored_sales_and_refuses_a_used_folder(spark, data_dir, tmp_path):
    names = ("receipt_lines", "shops", "shop_feed", "goods", "goods_feed", "weather_payloads", "forecast_payloads",
             "city_aliases", "weather_daily_prior")
    sources = {name: read_table(spark, f"{data_dir}/sf0.001", name) for name in names}
    span = dt.date(2024, 1, 1), dt.date(2024, 4, 30), dt.date(2024, 4, 30)
    wh = J.Warehouse(str(tmp_path / "one"))
    mart = U.warehouse_rebuild_job(spark, sources, wh, *span, NOW)
    active = WH.read_current(spark, wh.stores, STORES).where("is_active").select("store_id")
    stored = J.read_ods_sales(spark, wh).join(active, "store_id", "left_semi")
    assert mart.agg(F.sum("total_sales")).first()[0] == stored.agg(F.sum("total_amount")).first()[0]
    assert spark.read.parquet(wh.check_results).count() == 3 * 121
    with pytest.raises(ValueError, match="not empty"):
        U.warehouse_rebuild_job(spark, sources, wh, *span, NOW)


def test_daily_checks_of_a_day_do_not_depend_on_the_others(spark, data_dir, wh):
    tables = [read_table(spark, f"{data_dir}/odd", name) for name in ("receipt_lines", "shops", "goods")]
    many = U.daily_checks_job(spark, *tables, wh, "2024-04-01", "2024-04-20", NOW, "many")
    again = U.daily_checks_job(spark, *tables, wh, "2024-04-01", "2024-04-20", NOW, "many")
    assert again.count() == many.count() == 20 * 8
    one = U.daily_checks_job(spark, *tables, wh, DAY, DAY, NOW, "one").drop("batch_id", "result_id")
    assert not diff(rows(one), rows(many.where(F.col("check_day") == DAY).drop("batch_id", "result_id")))
