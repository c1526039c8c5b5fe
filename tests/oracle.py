"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck_rows(sql: str, source_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(source_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        if isinstance(v, float) and math.isnan(v):
            return ("n", "nan")
        return ("n", round(float(v), 6))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("m", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if v is None:
        return ("z", None)
    return ("s", str(v))


def normalise(rows, columns):
    out = []
    for r in rows:
        out.append(tuple(_norm(r[c] if isinstance(r, dict) else r[i]) for i, c in enumerate(columns)))
    return sorted(out, key=repr)


def assert_same(spark_df, sql: str, source_dir: str) -> int:
    cols, drows = duck_rows(sql, source_dir)
    srows = [r.asDict(recursive=True) for r in spark_df.collect()]
    assert list(spark_df.columns) == list(cols), (spark_df.columns, cols)
    left = normalise(srows, cols)
    right = normalise(drows, cols)
    if left != right:
        ls, rs = set(left), set(right)
        only_spark = [r for r in left if r not in rs][:5]
        only_duck = [r for r in right if r not in ls][:5]
        raise AssertionError(
            f"{len(left)} spark rows vs {len(right)} reference rows\n"
            f"only in spark: {only_spark}\nonly in reference: {only_duck}"
        )
    return len(left)
