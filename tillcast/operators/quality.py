"""Data-quality checks as DataFrame aggregates.

Checks over the same lines are fused into one aggregate (one scan), and the
verdicts come back as one row per check by unpivoting that single row.  Only
the handful of verdict rows ever reach the driver.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillcast.functions.numeric import count_where
from tillcast.schemas import CHECK_RESULTS
from tillcast.operators.sales import raw_amount, sale_days_filter
from tillcast.session import cut_lineage, drop_scratch

log = logging.getLogger(__name__)


class ChecksFailed(RuntimeError):
    """Raised after the check results were reported/stored."""

    def __init__(self, failed: list[str]):
        super().__init__("data checks failed: " + ", ".join(failed))
        self.failed = failed


def _ts(value) -> Column:
    return F.lit(str(value)).cast("timestamp_ntz")


def unpivot_counts(one_row: DataFrame, names: Sequence[str], value: str = "actual") -> DataFrame:
    """One row of named counts -> one row per name."""
    return one_row.unpivot([], list(names), "check_name", value)


def find_orphans(lines: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Lines whose store or product is missing from its dimension (NULL keys
    included); a line missing both appears once per kind."""
    cols = ["transaction_id", "store_id", "product_id", "quantity", "unit_price", "transaction_date",
            "_batch_id"]
    no_store = lines.join(stores.select("store_id"), "store_id", "left_anti").select(
        F.lit("store").alias("kind"), *cols)
    no_product = lines.join(products.select("product_id"), "product_id", "left_anti").select(
        F.lit("product").alias("kind"), *cols)
    return no_store.unionByName(no_product)


def expect_unique(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Key values occurring more than once (NULL equals NULL).

    Hashes of the keys are counted first.  Only rows whose hash occurs again
    are then grouped by the key itself, so keys that occur once, nearly all of
    them, are never shuffled.  The list of repeated hashes is stored: Spark
    knows its size and broadcasts it if it is small.
    """
    hashed = df.select(*cols).withColumn("key_hash", F.xxhash64(*cols))
    repeated = cut_lineage(hashed.groupBy("key_hash").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("key_hash"))
    return (hashed.join(repeated, "key_hash", "left_semi").groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


@dataclass(frozen=True)
class ColumnRule:
    """``not_null`` or an inclusive range with optional bounds (NULLs skip ranges)."""
    name: str
    column: str
    kind: str = "not_null"
    low: float | None = None
    high: float | None = None

    def failing(self) -> Column:
        c = F.col(self.column)
        if self.kind == "not_null":
            return c.isNull()
        bad = F.lit(False)
        if self.low is not None:
            bad = bad | (c < F.lit(self.low))
        if self.high is not None:
            bad = bad | (c > F.lit(self.high))
        return c.isNotNull() & bad


def expect_columns(df: DataFrame, rules: Sequence[ColumnRule]) -> DataFrame:
    """One verdict per rule, from a single aggregate over ``df``."""
    counts = df.agg(*[count_where(r.failing()).alias(r.name) for r in rules])
    return (counts.unpivot([], [r.name for r in rules], "rule", "failing_rows")
            .withColumn("passed", F.col("failing_rows") == 0))


def ods_sales_rules() -> list[tuple[str, Column]]:
    """Constraints of the ODS sales table, in reporting order."""
    return [
        ("not_null_transaction_id", F.col("transaction_id").isNull()),
        ("not_null_store_id", F.col("store_id").isNull()),
        ("not_null_product_id", F.col("product_id").isNull()),
        ("not_null_quantity", F.col("quantity").isNull()),
        ("not_null_unit_price", F.col("unit_price").isNull()),
        ("not_null_transaction_date", F.col("transaction_date").isNull()),
        ("quantity_non_negative", F.col("quantity") < 0),
        ("unit_price_non_negative", F.col("unit_price") < 0),
        ("total_amount_non_negative", (F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")) < 0),
        ("transaction_id_length", F.char_length("transaction_id") > 50),
    ]


def with_violations(df: DataFrame, rules: Sequence[tuple[str, Column]] | None = None) -> DataFrame:
    """Add ``violations``: names of broken rules in order (a NULL passes a CHECK)."""
    rules = ods_sales_rules() if rules is None else rules
    names = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]
    return df.withColumn("violations", F.filter(F.array(*names), lambda x: x.isNotNull()))


class ConstraintViolations(ValueError):
    """Rows broke table constraints while loading in strict mode."""


def load_with_constraints(df: DataFrame, accepted_path: str, rejected_path: str, strict: bool = False,
                          rules: Sequence[tuple[str, Column]] | None = None) -> int:
    """Write rows that meet the constraints and quarantine the rest.

    In strict mode nothing is written when any row breaks a rule; the run
    fails with the number of offending rows.  Returns the number of rejects.
    """
    broken = F.size("violations") > 0
    rejected = cut_lineage(with_violations(df, rules).where(broken))
    rejects = rejected.count()
    if strict and rejects:
        raise ConstraintViolations(f"{rejects} rows break table constraints")
    with_violations(df, rules).where(~broken).drop("violations").write.mode("append").parquet(accepted_path)
    rejected.write.mode("append").parquet(rejected_path)
    drop_scratch(df.sparkSession, rejected)
    return rejects


def enforce_constraints(df: DataFrame, rules: Sequence[tuple[str, Column]] | None = None
                        ) -> tuple[DataFrame, DataFrame]:
    """Split rows into (accepted, rejected-with-violations)."""
    tagged = with_violations(df, rules)
    rejected = tagged.where(F.size("violations") > 0)
    accepted = tagged.where(F.size("violations") == 0).drop("violations")
    return accepted, rejected


# ---------------------------------------------------------------- metric checks

OPERATORS = ("eq", "lt", "gt", "lte", "gte", "between")


@dataclass(frozen=True)
class Metric:
    """A one-value metric to compare with an expected value.

    ``value`` is a Column aggregate evaluated over ``source`` (one row), or
    ``sql`` a query text with named parameters, or ``rows`` a DataFrame, whose
    whole first row counts.
    ``expected`` is a number, text, date, time or truth value; for
    ``between``, a (low, high) pair; for a row of several columns, a tuple.
    """
    check_id: str
    expected: object
    operator: str = "eq"
    tolerance: float | None = None
    value: Column | None = None
    sql: str | None = None
    args: Mapping[str, object] | None = None
    rows: DataFrame | None = None


def _validate(m: Metric) -> str:
    op = m.operator.lower()
    if op not in OPERATORS:
        raise ValueError(f"unknown operator {m.operator!r} in check {m.check_id}")
    if op == "between":
        if not (isinstance(m.expected, (list, tuple)) and len(m.expected) == 2):
            raise ValueError(f"between needs a (low, high) pair in check {m.check_id}")
        if m.expected[0] is None or m.expected[1] is None or m.expected[0] > m.expected[1]:
            raise ValueError(f"malformed range {m.expected!r} in check {m.check_id}")
    return op


def _same_kind(kind: T.DataType, expected: object) -> bool:
    """Whether a value of a Spark type can be compared with a Python value."""
    if isinstance(expected, bool) or isinstance(kind, T.BooleanType):
        return isinstance(expected, bool) and isinstance(kind, T.BooleanType)
    if isinstance(expected, (int, float, Decimal)):
        return isinstance(kind, T.NumericType)
    if isinstance(expected, dt.date):
        return isinstance(kind, (T.DateType, T.TimestampType, T.TimestampNTZType))
    return isinstance(expected, str) and isinstance(kind, T.StringType)


def _order(row: DataFrame, bound: Sequence[object], tolerance: float | None) -> Column:
    """-1, 0 or 1: how the row compares with ``bound``; the first difference decides."""
    order = F.lit(0)
    for field, value in reversed(list(zip(row.schema, bound, strict=True))):
        number = isinstance(field.dataType, T.NumericType)
        actual = F.col(field.name).cast("double") if number else F.col(field.name)
        wanted = F.lit(float(value) if number else value)
        same = actual == wanted if tolerance is None or not number else F.abs(actual - wanted) <= tolerance
        order = F.when(same, order).when(actual < wanted, -1).otherwise(1)
    return order


def _verdict_struct(row: DataFrame, m: Metric) -> Column:
    """``check_id, actual, passed`` of a metric whose values are the columns of ``row``.

    NULLs, and types or widths that cannot be compared, fail the check.
    """
    op = m.operator.lower()
    bounds = m.expected if op == "between" else (m.expected,)
    if len(row.columns) == 1:
        bounds = [(bound,) for bound in bounds]
    fits = all(isinstance(bound, (list, tuple)) and len(bound) == len(row.columns)
               and all(_same_kind(f.dataType, v) for f, v in zip(row.schema, bound, strict=True)) for bound in bounds)
    passed = F.lit(False)
    if fits:
        low, high = (_order(row, bound, m.tolerance if op == "eq" else None) for bound in (bounds[0], bounds[-1]))
        passed = {"eq": low == 0, "lt": low < 0, "gt": low > 0, "lte": low <= 0, "gte": low >= 0,
                  "between": (low >= 0) & (high <= 0)}[op]
        for name in row.columns:
            passed = passed & F.col(name).isNotNull()
    texts = [F.col(name).cast("string") for name in row.columns]
    actual = texts[0] if len(texts) == 1 else F.concat(
        F.lit("("), F.concat_ws(", ", *[F.coalesce(text, F.lit("NULL")) for text in texts]), F.lit(")"))
    return F.struct(F.lit(m.check_id).alias("check_id"), actual.alias("actual"), passed.alias("passed"))


def assert_metrics(spark: SparkSession, source: DataFrame | None, metrics: Sequence[Metric],
                   fail_on_error: bool = False) -> DataFrame:
    """Evaluate every metric and report one verdict row per check.

    Column metrics over ``source`` are computed together in one aggregate; the
    others contribute the first row of their query or DataFrame.  Rows compare
    column by column, and the first difference decides.
    No row or a NULL value fails.  An unknown operator or malformed range
    raises before anything runs.  With ``fail_on_error`` the verdicts are
    computed first and a failure then raises.
    """
    ops = [_validate(m) for m in metrics]
    column_metrics = [m for m in metrics if m.value is not None]
    parts: list[DataFrame] = []
    if column_metrics:
        row = source.agg(*[m.value.alias(f"metric_{i}") for i, m in enumerate(column_metrics)])
        parts.append(row.select(F.inline(F.array(*[
            _verdict_struct(row.select(f"metric_{i}"), m) for i, m in enumerate(column_metrics)]))))
    for m in metrics:
        if m.value is None:
            rows = m.rows if m.rows is not None else spark.sql(m.sql, args=dict(m.args or {}))
            row = rows.toDF(*[f"metric_{i}" for i in range(len(rows.columns))]).limit(1)
            parts.append(row.select(F.inline(F.array(_verdict_struct(row, m)))))
    actuals = reduce(DataFrame.unionByName, parts)
    rows = []
    for m, op in zip(metrics, ops):
        exp_text = (f"[{m.expected[0]}, {m.expected[1]}]" if op == "between" else str(m.expected))
        rows.append((m.check_id, exp_text, op, None if m.tolerance is None else float(m.tolerance)))
    spec = spark.createDataFrame(rows, "check_id string, expected string, operator string, tolerance double")
    out = (spec.join(actuals, "check_id", "left")
           .select("check_id", "actual", "expected", "operator", "tolerance",
                   F.coalesce("passed", F.lit(False)).alias("passed")))
    if fail_on_error:
        verdicts = out.collect()
        for r in verdicts:
            log.info("check %s: actual=%s expected=%s operator=%s passed=%s", r.check_id, r.actual,
                     r.expected, r.operator, r.passed)
        failed = [r.check_id for r in verdicts if not r.passed]
        if failed:
            raise ChecksFailed(failed)
    return out


# ---------------------------------------------------------------- sales checks

LIVE_CHECKS = ["negative_amounts", "null_store_ids", "future_transactions"]


def _live_counts(now, grace_hours: float) -> list[Column]:
    limit = _ts(now) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(grace_hours * 3600.0))
    broken = (F.col("total_amount") < 0, F.col("store_id").isNull(), F.col("transaction_date") > limit)
    return [count_where(cond).alias(name) for cond, name in zip(broken, LIVE_CHECKS, strict=True)]


def live_check_counts(clean: DataFrame, now, grace_hours: float = 1.0) -> DataFrame:
    """The three blocking sales checks over cleaned lines, in one aggregate."""
    return unpivot_counts(clean.agg(*_live_counts(now, grace_hours)), LIVE_CHECKS)


def run_checks(clean: DataFrame, now, grace_hours: float = 1.0) -> DataFrame:
    """Verdict per live check: actual count, passed, and details on failure."""
    return _with_verdicts(live_check_counts(clean, now, grace_hours))


def run_checks_by_day(clean: DataFrame, days: Sequence[dt.date], now, grace_hours: float = 1.0) -> DataFrame:
    """``run_checks`` for each of the sale days, with the day as ``check_day``; days without lines pass."""
    counts = clean.groupBy(F.to_date("transaction_date").alias("check_day")).agg(*_live_counts(now, grace_hours))
    wanted = clean.sparkSession.createDataFrame([(day,) for day in days], "check_day date")
    return _with_verdicts(wanted.join(counts, "check_day", "left").na.fill(0)
                          .unpivot(["check_day"], LIVE_CHECKS, "check_name", "actual"))


def _with_verdicts(counts: DataFrame) -> DataFrame:
    return (counts
            .withColumn("passed", F.col("actual") == 0)
            .withColumn("details", F.when(~F.col("passed"),
                                          F.format_string("%s: actual %d", F.col("check_name"),
                                                          F.col("actual")))))


DAILY_CHECKS = ["negative_amounts", "null_store_ids", "future_transactions", "orphan_stores",
                "orphan_products", "large_quantities", "large_amounts", "has_data"]


def daily_quality_checks(staged: DataFrame, stores: DataFrame, products: DataFrame, day, now,
                         quantity_limit: int = 1000, amount_limit: int = 50000) -> DataFrame:
    """The eight daily checks of one sale day, one verdict row each."""
    return daily_quality_checks_by_day(staged, stores, products, [day], now, quantity_limit,
                                       amount_limit).drop("check_day")


def daily_quality_checks_by_day(staged: DataFrame, stores: DataFrame, products: DataFrame, days: Sequence, now,
                                quantity_limit: int = 1000, amount_limit: int = 50000) -> DataFrame:
    """The eight daily checks of each sale day in ``days``, one verdict row each.

    Two scans: the lines of the days feed seven counts in one aggregate, with
    the store and product lookups as left joins against the key sets; the
    future-date check reads the single ``transaction_date`` column of the whole
    table.  A day without lines fails ``has_data`` and passes what counts lines.
    """
    days = sorted({str(day) for day in days})
    store_keys = stores.select(F.col("store_id").alias("_sk")).distinct().withColumn("_s", F.lit(True))
    product_keys = products.select(F.col("product_id").alias("_pk")).distinct().withColumn("_p", F.lit(True))
    lines = (staged.where(sale_days_filter(days))
             .select(F.to_date("transaction_date").alias("check_day"), "store_id", "product_id", "quantity", "unit_price")
             .join(store_keys, F.col("store_id") == F.col("_sk"), "left")
             .join(product_keys, F.col("product_id") == F.col("_pk"), "left"))
    amount = raw_amount(lines)
    counts = lines.groupBy("check_day").agg(
        count_where(amount < 0).alias("negative_amounts"),
        count_where(F.col("store_id").isNull()).alias("null_store_ids"),
        count_where(F.col("_s").isNull()).alias("orphan_stores"),
        count_where(F.col("_p").isNull()).alias("orphan_products"),
        count_where(F.col("quantity") > quantity_limit).alias("large_quantities"),
        count_where(amount > amount_limit).alias("large_amounts"),
        F.lit(1).cast("bigint").alias("has_data"),
    )
    all_days = F.explode(F.array(*[F.lit(day).cast("date") for day in days])).alias("check_day")
    future = (staged.agg(count_where(F.col("transaction_date") > _ts(now)).alias("actual_value"))
              .select(all_days, F.lit("future_transactions").alias("check_name"), "actual_value"))
    of_lines = [c for c in DAILY_CHECKS if c != "future_transactions"]
    wanted = staged.sparkSession.range(1).select(all_days)
    out = (wanted.join(counts, "check_day", "left").na.fill(0)
           .unpivot(["check_day"], of_lines, "check_name", "actual_value").unionByName(future))
    expected = F.when(F.col("check_name") == "has_data", F.lit(1)).otherwise(F.lit(0)).cast("bigint")
    return (out.withColumn("expected_value", expected)
            .withColumn("passed", F.col("actual_value") == F.col("expected_value")))


def check_results_rows(verdicts: DataFrame, table_name: str, day, checked_at, batch_id: str,
                       actual: str = "actual") -> DataFrame:
    """Verdicts in the stored check-results layout; without ``day``, each verdict has its own ``check_day``.

    ``result_id`` is the same whenever the same check of a day is stored for the same batch and time.
    """
    rows = verdicts.withColumns({
        "table_name": F.lit(table_name), "operator": F.lit("eq"), "actual_value": F.col(actual).cast("bigint"),
        "checked_at": _ts(checked_at), "batch_id": F.lit(batch_id)})
    if day is not None:
        rows = rows.withColumn("check_day", F.lit(str(day)).cast("date"))
    for name, default in (("expected_value", F.lit(0).cast("bigint")), ("details", F.lit(None).cast("string"))):
        if name not in verdicts.columns:
            rows = rows.withColumn(name, default)
    result_id = F.xxhash64("table_name", "check_name", "check_day", "checked_at", "batch_id")
    return rows.withColumn("result_id", result_id).select(*CHECK_RESULTS.fieldNames())


def failed_checks(verdicts: DataFrame, blocking: Sequence[str] | None = None) -> list[str]:
    """Names of failed checks (only a few verdict rows are collected)."""
    rows = verdicts.where(~F.col("passed")).select("check_name").collect()
    names = [r.check_name for r in rows]
    return [n for n in names if blocking is None or n in blocking]

