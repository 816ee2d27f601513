"""Comparison helpers for tests."""

from __future__ import annotations

import datetime
import math


def norm(v, digits: int = 6):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, digits)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def _key(r):
    return tuple((x is None, str(type(x)), str(x)) for x in r)


def bag(rows, digits: int = 6) -> list:
    """Rows as a sorted list of normalised tuples (a multiset)."""
    return sorted((tuple(norm(x, digits) for x in r) for r in rows), key=_key)


def close_bags(a, b, rel: float = 1e-9) -> bool:
    """Equal multisets, doubles equal to a relative tolerance."""
    if len(a) != len(b):
        return False
    for ra, rb in zip(sorted(a, key=_key), sorted(b, key=_key)):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=rel, abs_tol=1e-6):
                    return False
            elif x != y:
                return False
    return True


TABLES = ["position_envelopes", "alerts", "combat_results", "bronze_alerts", "bronze_combats"]


def duck_for(folder: str):
    """A DuckDB connection with one view per input table of ``folder``."""
    import duckdb

    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con
