"""Helpers to compare a Spark result with a DuckDB reference statement."""

from __future__ import annotations

import datetime
import math
from pathlib import Path

import numpy as np
import pandas as pd

TABLES = (
    "issue_timeline", "issue_tracker", "service_level_agreement", "customer_support_agents", "users", "schools",
    "tier_sla_policy", "product_generics", "tracker_extract",
)


def duckdb_connection(folder: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        path = Path(folder) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime.combine(v, datetime.time())
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def as_multiset(rows, columns) -> list[tuple]:
    out = [tuple(_norm(r[c]) for c in columns) for r in rows]
    return sorted(out, key=lambda t: tuple((x is not None, str(type(x)), x if x is not None else 0) for x in t))


def compare(spark_df, con, sql: str, rel_tol: float = 1e-6) -> list[str]:
    """Differences between the Spark result and the SQL result (empty if equal)."""
    got_rows = [r.asDict(recursive=True) for r in spark_df.collect()]
    cols = spark_df.columns
    exp = con.execute(sql).df()
    problems = []
    if list(exp.columns) != cols:
        missing = [c for c in cols if c not in exp.columns]
        if missing:
            return [f"columns differ: spark {cols} sql {list(exp.columns)}"]
    exp_rows = [{c: (None if (isinstance(v, float) and math.isnan(v)) or v is pd.NaT else v)
                 for c, v in zip(exp.columns, row)} for row in exp.itertuples(index=False, name=None)]
    for r in exp_rows:
        for c, v in r.items():
            if v is not None and not isinstance(v, (list, tuple, str, bytes)):
                try:
                    if pd.isna(v):
                        r[c] = None
                except (TypeError, ValueError):
                    pass
    a = as_multiset(got_rows, cols)
    b = as_multiset(exp_rows, cols)
    if len(a) != len(b):
        problems.append(f"row count spark={len(a)} sql={len(b)}")
    sa, sb = set(a), set(b)
    only_a = [x for x in a if x not in sb][:3]
    only_b = [x for x in b if x not in sa][:3]
    if only_a or only_b:
        problems.append(f"only in spark: {only_a}; only in sql: {only_b}")
    return problems
