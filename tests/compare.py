"""Comparison of a Spark result with a DuckDB result, row for row."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


def _normal(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, (np.floating,)):
        v = float(value)
        return None if math.isnan(v) else v
    if isinstance(value, (np.integer,)):
        return int(value)
    if isinstance(value, (np.bool_,)):
        return bool(value)
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    if isinstance(value, np.ndarray):
        return [_normal(v) for v in value.tolist()]
    if isinstance(value, (list, tuple)):
        return [_normal(v) for v in value]
    if value is pd.NaT:
        return None
    return value


def _same(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(float(a)) or math.isinf(float(b)):
            return float(a) == float(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_same(x, y, rel, abs_tol) for x, y in zip(a, b))
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(pd.Timestamp(a)) == str(pd.Timestamp(b))
    return a == b


def rows_of(frame: pd.DataFrame, columns, key):
    records = [[_normal(v) for v in row] for row in frame[list(columns)].itertuples(index=False)]
    idx = [list(columns).index(k) for k in key]

    def sort_key(r):
        return tuple((x is None, str(x) if not isinstance(x, (int, float)) else x) for x in (r[i] for i in idx))

    return sorted(records, key=sort_key)


def assert_same_result(spark_df, duck_rel, key, columns=None, rel: float = 1e-9, abs_tol: float = 1e-6,
                       ordered: bool = False):
    """Asserts that a Spark DataFrame and a DuckDB result hold the same rows.

    Rows are matched after sorting by ``key`` unless ``ordered``; floats
    compare within a tolerance and NaN equals NULL.
    """
    left = spark_df.toPandas()
    right = duck_rel.df() if hasattr(duck_rel, "df") else duck_rel
    columns = list(columns or spark_df.columns)
    missing = [c for c in columns if c not in right.columns]
    assert not missing, f"reference lacks columns {missing}"
    assert len(left) == len(right), f"row counts differ: spark {len(left)}, reference {len(right)}"
    if ordered:
        a = [[_normal(v) for v in row] for row in left[columns].itertuples(index=False)]
        b = [[_normal(v) for v in row] for row in right[columns].itertuples(index=False)]
    else:
        a, b = rows_of(left, columns, key), rows_of(right, columns, key)
    for i, (ra, rb) in enumerate(zip(a, b)):
        for c, x, y in zip(columns, ra, rb):
            assert _same(x, y, rel, abs_tol), f"row {i} column {c}: spark {x!r}, reference {y!r}\n{ra}\n{rb}"
