"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["receipt_lines", "weather_payloads", "shops", "goods", "city_aliases", "shop_feed", "goods_feed",
          "weather_daily_prior", "mart_snapshot", "task_events", "check_runs", "forecast_payloads"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("num", float(v))
    if isinstance(v, (int, float)):
        if isinstance(v, float) and math.isnan(v):
            return None
        return ("num", float(v))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, repr(round(x[1], 6)) if isinstance(x, tuple) and x and x[0] == "num"
                                            else repr(x)) for x in row)


def _close(a, b, rel=1e-9, abs_=1e-9):
    if isinstance(a, tuple) and isinstance(b, tuple) and a and b and a[0] == "num" and b[0] == "num":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def diff(spark_rows: list[tuple], duck: list[tuple], limit: int = 5) -> list[str]:
    """Differences between two row multisets; empty when they agree."""
    a = sorted((tuple(_norm(x) for x in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(x) for x in r) for r in duck), key=_key)
    problems = []
    if len(a) != len(b):
        problems.append(f"row count spark={len(a)} duckdb={len(b)}")
        sa, sb = set(map(repr, a)), set(map(repr, b))
        problems += [f"only spark: {x}" for x in list(sa - sb)[:limit]]
        problems += [f"only duckdb: {x}" for x in list(sb - sa)[:limit]]
        return problems
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_close(p, q) for p, q in zip(x, y)):
            problems.append(f"spark {x}\n   duckdb {y}")
            if len(problems) >= limit:
                break
    return problems
