"""Compare a Spark result with a DuckDB query as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("order_status_log", "app_users", "fx_rates", "fx_rate_pulls", "countries")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(v)
    if isinstance(v, Decimal):
        return float(f"{float(v):.12g}") if v != v.to_integral_value() or abs(v) > 10**15 else int(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__),
                  f"{x:.4g}" if isinstance(x, float) else str(x)) for x in row)


def _close(a, b) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) or isinstance(y, float):
            if x is None or y is None:
                if x is not y:
                    return False
            elif not math.isclose(float(x), float(y), rel_tol=1e-9, abs_tol=1e-12):
                return False
        elif x != y:
            return False
    return True


def duck_rows(sql: str, source_dir: str, extra: dict[str, str] | None = None) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{source_dir}/{t}.parquet')")
    for name, path in (extra or {}).items():
        con.execute(f"create view {name} as select * from read_parquet('{path}/*.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same_rows(df, sql: str, source_dir: str, check_columns: bool = True,
                     extra: dict[str, str] | None = None) -> None:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(sql, source_dir, extra)
    if check_columns:
        assert s_cols == d_cols, f"columns differ:\n spark {s_cols}\n duck  {d_cols}"
    sc, dc = Counter(s_rows), Counter(d_rows)
    if sc != dc and len(s_rows) == len(d_rows):
        if all(_close(a, b) for a, b in zip(sorted(s_rows, key=_key), sorted(d_rows, key=_key))):
            return
    if sc != dc:
        only_s = sorted((sc - dc).elements(), key=_key)[:5]
        only_d = sorted((dc - sc).elements(), key=_key)[:5]
        raise AssertionError(
            f"{len(s_rows)} spark rows vs {len(d_rows)} duckdb rows\n"
            f" only in spark: {only_s}\n only in duckdb: {only_d}")
