"""Compare two result tables as multisets of rows (for tests and checks).

Values are normalised across engines: instants become UTC epoch
microseconds, dates ISO text, NaN and null both become None (pandas cannot
tell them apart in numeric columns), and doubles are rounded to a number of
significant digits so last-bit differences of ``cos`` or ``sqrt`` between
engines do not count.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import numpy as np
import pandas as pd


def _norm(v, digits: int):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, bool | np.bool_):
        return bool(v)
    if isinstance(v, int | np.integer):
        return int(v)
    if isinstance(v, float | np.floating | Decimal):
        f = float(v)
        if math.isnan(f):
            return None
        if f == 0 or math.isinf(f):
            return f + 0.0
        r = float(f"{f:.{digits}g}")
        return int(r) if r.is_integer() and abs(r) < 2**53 else r
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return int(v.value // 1000)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return int((v - dt.datetime(1970, 1, 1)) / dt.timedelta(microseconds=1))
    if isinstance(v, dt.date):
        # Pandas hands DATE columns back as midnight timestamps; compare on that footing.
        return _norm(dt.datetime(v.year, v.month, v.day), digits)
    if isinstance(v, np.datetime64):
        return _norm(pd.Timestamp(v), digits)
    return v


def _rows(pdf: pd.DataFrame, digits: int) -> list[tuple]:
    return [tuple(_norm(x, digits) for x in rec) for rec in pdf.astype(object).itertuples(index=False, name=None)]


def _key(row: tuple):
    out = []
    for v in row:
        if v is None:
            out.append((0, 0.0, ""))
        elif isinstance(v, bool | int | float):
            out.append((1, float(v), ""))
        else:
            out.append((2, 0.0, str(v)))
    return tuple(out)


def diff_tables(left: pd.DataFrame, right: pd.DataFrame, digits: int = 10, show: int = 5) -> str | None:
    """None when both frames hold the same multiset of rows, else a short report."""
    if list(left.columns) != list(right.columns):
        return f"columns differ: {list(left.columns)} vs {list(right.columns)}"
    a = _rows(left, digits)
    b = _rows(right, digits)
    ca, cb = Counter(a), Counter(b)
    if ca == cb:
        return None
    only_a = sorted((ca - cb).elements(), key=_key)[:show]
    only_b = sorted((cb - ca).elements(), key=_key)[:show]
    return f"rows {len(a)} vs {len(b)}; only left: {only_a}; only right: {only_b}"
