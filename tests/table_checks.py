"""DuckDB views of the test tables and comparison of results with it."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ("persons", "sales_records", "census_lines", "sales_lines", "sales_files",
          "predictions")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str = "sf0.01") -> str:
    return os.path.join(data_root(), name)


def duck_for(directory: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(directory, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm_value(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == 0:
            return 0.0
        if math.isinf(v):
            return v
        return float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return norm_value(v.tolist(), digits)
    return v


def norm_rows(rows, digits: int = 6):
    return Counter(tuple(norm_value(v, digits) for v in r) for r in rows)


def assert_same_rows(spark_df, con, sql, digits: int = 6, ordered: bool = False):
    got = [tuple(r) for r in spark_df.collect()]
    want = con.execute(sql).fetchall()
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} expected"
    if ordered:
        assert [tuple(norm_value(v, digits) for v in r) for r in got] == \
               [tuple(norm_value(v, digits) for v in r) for r in want]
    else:
        g, w = norm_rows(got, digits), norm_rows(want, digits)
        if g != w:
            missing = list((w - g).items())[:5]
            extra = list((g - w).items())[:5]
            raise AssertionError(f"rows differ; expected but absent: {missing}; "
                                 f"unexpected: {extra}")
