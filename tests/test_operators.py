"""Edge cases of the operators on small frames built here."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F
from tillcast.functions.numeric import pearson_r
from tillcast.functions.weather_json import as_int, parsed, whole_number_text
from tillcast.operators import mart as M
from tillcast.operators import monitoring as MON
from tillcast.operators import quality as Q
from tillcast.operators import sales as S
from tillcast.operators import upsert as U
from tillcast.operators import weather as W
from tillcast.operators.identity import with_row_id
from tillcast.schemas import STAGING_SALES
from tillcast.sources.warehouse import only_touched, replace_partitions

NOW = dt.datetime(2024, 5, 1, 2, 0, 0)
T0 = dt.datetime(2024, 4, 15, 10, 0, 0)


def staged(spark, rows):
    full = [r + (None,) * (len(STAGING_SALES) - len(r)) for r in rows]
    full = [r[:8] + ("b1",) if r[8] is None else r for r in full]
    return spark.createDataFrame(full, STAGING_SALES)


def test_clipping_keeps_nulls_and_rows(spark):
    df = staged(spark, [("T1", 1, 10, q, D("2.00"), T0) for q in [7, -4, 0, -9, 12, None]])
    out = S.clean_sales(df, "src", "b", NOW).orderBy(F.monotonically_increasing_id()).collect()
    assert [r.quantity for r in out] == [7, 0, 0, 0, 12, None]
    assert [r.total_amount for r in out] == [D("14.00"), D("0.00"), D("0.00"), D("0.00"), D("24.00"), None]
    assert {r.etl_source for r in out} == {"src"} and {r.etl_batch_id for r in out} == {"b"}


def test_mean_line_amount_versus_mean_receipt(spark):
    df = staged(spark, [("T1", 1, 10, 1, D("10.00"), T0), ("T1", 1, 11, 1, D("30.00"), T0)])
    clean = S.clean_sales(df, "s", "b", NOW)
    stores = spark.createDataFrame([(1, "A", 1, "X", True)], "store_id int, store_name string, city_id int, "
                                                             "city_name string, is_active boolean")
    day = S.daily_store_sales(clean, stores).first()
    assert day.avg_receipt == D("20.00") and day.total_transactions == 1
    assert S.sales_summary(clean).first().mean_receipt == D("40.00")


def test_mean_is_rounded_once_from_the_exact_value(spark):
    rows = [("T%d" % i, 1, 10, 1, D("0.01"), T0) for i in range(10_000)]
    rows += [("U%d" % i, 1, 10, 1, D("0.00"), T0) for i in range(10_001)]
    clean = S.clean_sales(staged(spark, rows), "s", "b", NOW)
    stores = spark.createDataFrame([(1,)], "store_id int")
    assert S.daily_store_sales(clean, stores).first().avg_receipt == D("0.00")


def test_half_cent_mean_rounds_away_from_zero(spark):
    rows = [("T1", 1, 10, 1, D("10.01"), T0), ("T2", 1, 10, 1, D("10.00"), T0)]
    clean = S.clean_sales(staged(spark, rows), "s", "b", NOW)
    stores = spark.createDataFrame([(1,)], "store_id int")
    assert S.daily_store_sales(clean, stores).first().avg_receipt == D("10.01")


def test_top_category_ties_go_to_lowest_name(spark):
    cat = spark.createDataFrame(
        [(1, dt.date(2024, 4, 15), "b", D("5.00")), (1, dt.date(2024, 4, 15), "a", D("5.00")),
         (1, dt.date(2024, 4, 15), "c", None), (2, dt.date(2024, 4, 15), "z", None),
         (2, dt.date(2024, 4, 15), "Я", D("1.00")), (2, dt.date(2024, 4, 15), "A", D("1.00"))],
        "store_id int, report_date date, category string, category_sales decimal(22,2)")
    top = {r.store_id: r.top_category for r in S.top_category(cat).collect()}
    assert top == {1: "a", 2: "A"}


def readings(spark, rows):
    return spark.createDataFrame(
        rows, "city_name string, extraction_timestamp timestamp_ntz, extracted_temperature decimal(5,2), "
              "extracted_humidity int, extracted_pressure int, weather_main string")


def test_daily_weather_rounding_and_mode(spark):
    t = dt.datetime(2024, 1, 1, 5)
    df = readings(spark, [("velmora", t, D("1.00"), 64, 1000, "Rain"), ("Velmora", t, D("2.00"), 65, 1001, "Clear"),
                          ("Velmora", t, None, None, None, None), ("Velmora", t, None, None, None, None)])
    aliases = spark.createDataFrame([("velmora", "Velmora")], "alias string, city_name string")
    row = W.daily_weather(df, aliases).collect()
    assert len(row) == 1
    r = row[0]
    assert r.avg_humidity == 65 and r.dominant_weather == "Clear" and r.measurements_count == 4
    assert r.avg_temperature == D("1.50") and r.avg_pressure == 1001
    dom = W.dominant_weather(df, aliases).first()
    assert dom.dominant_weather == "Clear" and dom.occurrences == 1


def test_dominant_weather_without_conditions(spark):
    df = readings(spark, [("A", dt.datetime(2024, 1, 1), None, None, None, None)])
    aliases = spark.createDataFrame([], "alias string, city_name string")
    r = W.dominant_weather(df, aliases).first()
    assert r.dominant_weather is None and r.occurrences == 0


# Made-up weather documents for the parser, including broken ones.
DOCS = [
    ("ok", '{"name":"A","main":{"temp":20.555,"humidity":"12","pressure":1000},"weather":[],'
           '"_metadata":{"extraction_timestamp":"2024-01-01T05:00:00Z"}}'),
    ("frac", '{"name":"A","main":{"humidity":65.5},"_metadata":{"extraction_timestamp":"2024-01-01T05:00:00+00:00"}}'),
    ("cut", '{"name":"A","main":{"humidity":'),
    ("noname", '{"main":{},"_metadata":{"extraction_timestamp":"2024-01-01T05:00:00Z"}}'),
    ("nozone", '{"name":"A","_metadata":{"extraction_timestamp":"2024-01-01T05:00:00"}}'),
    ("offset", '{"name":"B","_metadata":{"extraction_timestamp":"2024-01-01T02:30:00+03:00"}}'),
    ("pretty", '{\n  "name": "\\u0412",\n  "wind": {"speed": 3.456},\n  "_metadata": '
               '{"extraction_timestamp": "2024-01-01T05:00:00Z"}\n}'),
]


def payloads(spark):
    return spark.createDataFrame([(i, f"k/{i}", b) for i, b in DOCS], "payload_id string, object_key string, body string")


def test_weather_document_validation(spark):
    reasons = {r.payload_id: r.reason for r in W.quarantine(payloads(spark)).collect()}
    assert reasons == {"frac": "bad_humidity", "cut": "invalid_json", "noname": "missing_name",
                       "nozone": "missing_extraction_time"}


def test_weather_fields_and_utc(spark):
    staged_rows = {r.city_name: r for r in W.stage_readings(payloads(spark), NOW).collect()}
    assert staged_rows["A"].extracted_temperature == D("20.56")
    assert staged_rows["A"].extracted_humidity == 12 and staged_rows["A"].weather_main is None
    assert staged_rows["B"].extraction_timestamp == dt.datetime(2023, 12, 31, 23, 30)
    assert staged_rows["В"].wind_speed == D("3.46")
    fields = {r.payload_id for r in W.extract_weather_fields(payloads(spark)).collect()}
    assert "frac" not in fields and "cut" not in fields and "ok" in fields


def test_stage_readings_collapse_retried_bodies(spark):
    body = DOCS[0][1]
    df = spark.createDataFrame([("p1", "k1", body), ("p2", "k2", body)], "payload_id string, object_key string, body string")
    out = W.stage_readings(df, NOW).collect()
    assert len(out) == 1 and out[0].ingestion_id == W.stage_readings(df, NOW).first().ingestion_id


def mart_rows(spark, rows):
    return spark.createDataFrame(
        rows, "report_date date, city_name string, store_name string, store_id int, weather_condition string, "
              "total_sales decimal(14,2), total_transactions int, avg_temperature_c decimal(5,2)")


def monthly(spark, rows):
    return spark.createDataFrame(rows, "store_id int, store_name string, city_name string, month date, "
                                       "monthly_sales decimal(24,2)")


def test_mart_rows_cover_inactive_unknown_and_missing_weather(spark):
    lines = staged(spark, [("T1", 1, 999, 1, D("5.00"), T0), ("T2", 2, 10, 1, D("5.00"), T0)])
    clean = S.clean_sales(lines, "s", "b", NOW)
    stores = spark.createDataFrame([(1, "A", 1, "X", True), (2, "B", 1, "X", None)],
                                   "store_id int, store_name string, city_id int, city_name string, is_active boolean")
    products = spark.createDataFrame([(10, "food")], "product_id int, category string")
    weather = spark.createDataFrame([], "date date, city_name string, avg_temperature decimal(5,2), "
                                        "min_temperature decimal(5,2), max_temperature decimal(5,2), avg_humidity int, "
                                        "total_precipitation decimal(6,2), dominant_weather string")
    rows = M.build_mart_rows(clean, stores, products, weather).collect()
    assert len(rows) == 1 and rows[0].store_id == 1
    assert rows[0].top_category == "undetermined" and rows[0].avg_temperature_c is None


def test_upsert_null_overwrites_and_duplicates_raise(spark):
    target = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], "k int, v string, w string")
    source = spark.createDataFrame([(1, None, "new"), (3, "c", "z")], "k int, v string, w string")
    out = {r.k: (r.v, r.w) for r in U.upsert(target, source, ["k"], ["v"]).collect()}
    assert out == {1: (None, "x"), 2: ("b", "y"), 3: ("c", "z")}
    dup = spark.createDataFrame([(1, "a", "x"), (1, "b", "y")], "k int, v string, w string")
    with pytest.raises(U.DuplicateSourceKeys):
        U.upsert(target, dup, ["k"], ["v"])


def test_purge_keeps_reading_at_cutoff(spark):
    df = readings(spark, [("A", dt.datetime(2024, 3, 31), None, None, None, None),
                          ("A", dt.datetime(2024, 3, 30, 23, 59, 59), None, None, None, None)])
    kept = W.purge_expired(df, dt.date(2024, 4, 30), 30).collect()
    assert [r.extraction_timestamp for r in kept] == [dt.datetime(2024, 3, 31)]


def test_future_check_excludes_exact_grace_boundary(spark):
    lines = staged(spark, [("T1", 1, 10, 1, D("1.00"), dt.datetime(2024, 5, 1, 3, 0, 0)),
                           ("T2", 1, 10, 1, D("1.00"), dt.datetime(2024, 5, 1, 3, 0, 1))])
    res = {r.check_name: r.actual for r in Q.run_checks(S.clean_sales(lines, "s", "b", NOW), NOW).collect()}
    assert res["future_transactions"] == 1


def test_metric_checks(spark):
    df = spark.createDataFrame([(1,), (2,)], "x int")
    metrics = [Q.Metric("none", 0, "eq", value=F.max(F.when(F.col("x") > 5, F.col("x")))),
               Q.Metric("bound", (1, 2), "between", value=F.max("x")),
               Q.Metric("tol", 3, "EQ", 0.5, value=F.sum("x") - F.lit(0.4)),
               Q.Metric("sql", 2, "gte", sql="SELECT count(*) FROM VALUES (1), (2) AS t(a) WHERE a >= :lo",
                        args={"lo": 1})]
    out = {r.check_id: r for r in Q.assert_metrics(spark, df, metrics).collect()}
    assert out["none"].passed is False and out["none"].actual is None
    assert out["bound"].passed and out["tol"].passed and out["tol"].operator == "eq"
    assert out["sql"].passed and out["sql"].actual == "2"
    with pytest.raises(ValueError):
        Q.assert_metrics(spark, df, [Q.Metric("bad", 1, "approx", value=F.max("x"))])
    with pytest.raises(Q.ChecksFailed):
        Q.assert_metrics(spark, df, metrics, fail_on_error=True)


def test_constraint_violations_in_order(spark):
    lines = staged(spark, [("X" * 51, None, 1, -1, D("2.00"), T0), ("T", 1, 1, 1, D("1.00"), T0)])
    accepted, rejected = Q.enforce_constraints(lines.select(*STAGING_SALES.fieldNames()[:6]))
    assert accepted.count() == 1
    assert rejected.first().violations == ["not_null_store_id", "quantity_non_negative",
                                           "total_amount_non_negative", "transaction_id_length"]


def test_slow_runs_open_run_measured_to_now(spark):
    log = spark.createDataFrame(
        [("j", dt.datetime(2024, 4, 30), "STARTED", dt.datetime(2024, 4, 30, 21, 0)),
         ("k", dt.datetime(2024, 4, 30), "STARTED", dt.datetime(2024, 4, 30, 22, 0)),
         ("k", dt.datetime(2024, 4, 30), "SUCCESS", dt.datetime(2024, 4, 30, 23, 0))],
        "dag_id string, execution_date timestamp_ntz, status string, log_timestamp timestamp_ntz")
    out = MON.slow_runs(log, dt.datetime(2024, 4, 30, 23, 0)).collect()
    assert [(r.dag_id, r.duration_seconds, r.is_open) for r in out] == [("j", 7200, True)]


def test_strict_constraint_load_writes_nothing(spark, tmp_path):
    lines = staged(spark, [("T", None, 1, 1, D("1.00"), T0), ("U", 1, 1, 1, D("1.00"), T0)])
    cols = STAGING_SALES.fieldNames()[:6]
    with pytest.raises(Q.ConstraintViolations):
        Q.load_with_constraints(lines.select(*cols), str(tmp_path / "ok"), str(tmp_path / "bad"), strict=True)
    assert not (tmp_path / "ok").exists()
    assert Q.load_with_constraints(lines.select(*cols), str(tmp_path / "ok"), str(tmp_path / "bad")) == 1
    assert spark.read.parquet(str(tmp_path / "ok")).count() == 1


NOW_F = dt.datetime(2024, 4, 30, 12, 0, 0)


def faulty_lines(spark):
    """Made-up lines with one fault each, and one without."""
    hour = dt.timedelta(hours=1)
    rows = [("R-1", 2, 7, 4, D("3.25"), NOW_F - hour),
            ("R-2", None, 7, 1, D("8.10"), NOW_F - hour),
            ("R-3", 2, 7, 1, D("8.10"), NOW_F + 30 * hour),
            ("R-4", 2, 7, 6, D("-5.00"), NOW_F - hour),
            ("R-5", 99, 8, 1001, D("49.96"), NOW_F - hour)]
    return staged(spark, rows)


def test_each_fault_is_counted_once(spark):
    clean = S.clean_sales(faulty_lines(spark), "s", "b", NOW_F)
    assert sorted(r.total_amount for r in clean.collect()) == [D("0.00"), D("8.10"), D("8.10"), D("13.00"), D("50009.96")]
    checks = {r.check_name: r.actual for r in Q.run_checks(clean, NOW_F, 0).collect()}
    assert checks == {"negative_amounts": 0, "null_store_ids": 1, "future_transactions": 1}
    stores, products = spark.createDataFrame([(2,)], "store_id int"), spark.createDataFrame([(7,)], "product_id int")
    orphans = Q.find_orphans(faulty_lines(spark), stores, products).groupBy("kind").count().collect()
    assert {r.kind: r["count"] for r in orphans} == {"store": 2, "product": 1}


def test_checks_by_day_cover_days_without_lines(spark):
    clean = S.clean_sales(faulty_lines(spark), "s", "b", NOW_F)
    days = [NOW_F.date() + dt.timedelta(days=i) for i in range(3)]
    found = {(r.check_day, r.check_name): r.actual for r in Q.run_checks_by_day(clean, days, NOW_F, 0).collect()}
    assert len(found) == 9 and {key for key, n in found.items() if n} == {(days[0], "null_store_ids"), (days[1], "future_transactions")}


def test_store_totals_of_amounts_and_receipts(spark):
    df = spark.createDataFrame([(1, D("100"), "A"), (1, D("200"), "B"), (1, D("300"), "B"), (1, None, None), (2, D("7.77"), "C")],
                               "store_id int, total_amount decimal(12,2), transaction_id string")
    r = {x.store_id: x for x in S.store_totals(df).collect()}
    assert (r[1].total, r[1].mean_amount, r[1].line_count, r[1].receipts) == (D("600.00"), D("200.00"), 3, 2)
    assert (r[2].total, r[2].receipts) == (D("7.77"), 1)


def test_constant_values_have_no_correlation(spark):
    rows = spark.range(40_000).selectExpr("id % 400 as g", "cast(0.1 as double) * 7 as x", "cast(id as double) as y").repartition(7)
    assert rows.groupBy("g").agg(pearson_r("x", "y").alias("r")).where("r is not null").count() == 0
    assert rows.groupBy("g").agg(pearson_r("y", "x").alias("r")).where("r is not null").count() == 0


def test_ids_tell_microseconds_apart(spark):
    times = spark.createDataFrame([(dt.datetime(2024, 1, 1, 0, 0, 0, us),) for us in (1, 544, 544)], "t timestamp_ntz")
    assert with_row_id(times, ["t"]).select("row_id").distinct().count() == 2


def test_summary_of_no_lines(spark):
    empty = S.clean_sales(faulty_lines(spark).limit(0), "s", "b", NOW_F)
    row = S.sales_summary(empty).first()
    assert (row.receipts, row.lines, row.revenue) == (0, 0, None)


def test_signed_strings_are_no_whole_numbers(spark):
    bodies = [('{"h": %s}' % h,) for h in ('"12"', "12", "-12", '"+12"', '"-12"', "1.5", "null")]
    v = parsed(F.col("body"))
    got = [r.n for r in spark.createDataFrame(bodies, "body string").select(as_int(whole_number_text(v, "$.h")).alias("n")).collect()]
    assert got == [12, 12, -12, None, None, None, None]


def test_metrics_of_any_type(spark):
    df = spark.createDataFrame([("b", dt.date(2024, 2, 1)), ("a", dt.date(2024, 1, 1))], "s string, d date")
    metrics = [Q.Metric("text", "a", value=F.min("s")), Q.Metric("text_range", ("a", "c"), "between", value=F.max("s")),
               Q.Metric("date", dt.date(2024, 1, 15), "gt", value=F.max("d")), Q.Metric("text_as_number", 1, value=F.min("s")),
               Q.Metric("number_as_text", "2", value=F.count("s")),
               Q.Metric("row", (2, "x"), sql="SELECT 2, 'x'"), Q.Metric("other_row", (2, "y"), sql="SELECT 2, 'x'"),
               Q.Metric("wider_row", 2, sql="SELECT 2, 'x'"), Q.Metric("no_row", 2, sql="SELECT 2 WHERE false")]
    passed = {r.check_id for r in Q.assert_metrics(spark, df, metrics).collect() if r.passed}
    assert passed == {"text", "text_range", "date", "row"}


def test_partitions_are_read_and_written_whole(spark, tmp_path):
    path = str(tmp_path / "t")
    rows = spark.range(10).selectExpr("id", "if(id < 3, null, date_add(date'2024-01-01', cast(id as int))) as day")
    replace_partitions(rows, path, "day")
    new = rows.where("id in (1, 5)")
    assert sorted(r.id for r in only_touched(spark.read.parquet(path), new, ["day"]).collect()) == [0, 1, 2, 5]
    assert only_touched(spark.read.parquet(path), new.limit(0), ["day"]).count() == 0


def test_a_large_day_is_written_by_several_tasks(spark, tmp_path):
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "200k")
    try:
        rows = spark.range(0, 300_000, 1, 8).selectExpr("id", "sha2(cast(id as string), 256) as s", "date'2024-01-01' as day")
        replace_partitions(rows, str(tmp_path / "t"), "day")
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert len(list((tmp_path / "t").rglob("part-*"))) > 3


def test_lines_loaded_again_carry_the_new_load(spark):
    first = S.add_audit_columns(spark.createDataFrame([("r1", D("2.50")), (None, None)], "transaction_id string, unit_price decimal(10,2)"),
                                "nightly", "ods_20240415", "2024-04-16 02:00:00")
    again = S.add_audit_columns(first, "repair", "repair_20240501", NOW_F)
    assert again.columns == first.columns
    assert {(r.transaction_id, r.etl_source, r.etl_batch_id, r.etl_created_at) for r in again.collect()} == {
        ("r1", "repair", "repair_20240501", NOW_F), (None, "repair", "repair_20240501", NOW_F)}
