"""Comparison helpers: run a job and an SQL statement over the same tables."""

import decimal
import math
import os

import duckdb

TABLES = ["players", "client_apps", "tournaments", "client_events", "ledger", "game_plays", "logins",
          "install_feed", "touch_feed", "spend_report", "import_lines", "ltv_scores", "title_events", "site_records", "lookup_records"]


def duck(data_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(data_dir, t)}.parquet'")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(norm(x) for x in v.tolist())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), round(x, 3) if isinstance(x, float) else (x if x is not None else 0))
                 for x in row)


def _close(a, b):
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(a - b) <= 1e-6 * max(1.0, abs(a), abs(b))
    return a == b


def same_rows(rows_a, rows_b):
    a = sorted((tuple(norm(v) for v in r) for r in rows_a), key=_key)
    b = sorted((tuple(norm(v) for v in r) for r in rows_b), key=_key)
    return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
