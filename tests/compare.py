"""Row-set comparison of a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = (
    "observations", "series", "measures", "sectors", "code_lists", "population",
    "listing_pages", "remote_files", "manifest_entries", "landed_files",
)


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, under the folder named by TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_frame(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) < 1e15:
            return int(v)
        return round(v, 9) if abs(v) < 1e9 else float(f"{v:.9e}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df[columns].itertuples(index=False, name=None)]


def _key(row: tuple):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def same_rows(spark_rows: list[tuple], oracle_rows: list[tuple], ordered: bool = False) -> tuple[bool, str]:
    a, b = list(spark_rows), list(oracle_rows)
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    if len(a) != len(b):
        return False, f"row counts differ: spark {len(a)} vs oracle {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        if x != y:
            close = len(x) == len(y) and all(
                (p == q) or (isinstance(p, float) and isinstance(q, (int, float)) and math.isclose(p, q, rel_tol=1e-9, abs_tol=1e-6))
                or (isinstance(q, float) and isinstance(p, (int, float)) and math.isclose(p, q, rel_tol=1e-9, abs_tol=1e-6))
                for p, q in zip(x, y)
            )
            if not close:
                return False, f"row {i} differs: spark {x} vs oracle {y}"
    return True, ""
