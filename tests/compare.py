"""Comparing DataFrame results with reference rows, floats within a tolerance."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable, Sequence


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    if isinstance(v, bool) or v is None or isinstance(v, str):
        return v
    if isinstance(v, int):
        return v
    return float(v) if hasattr(v, "__float__") else v


def _key(row: Sequence) -> tuple:
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, "", round(v, 6)))
        elif v is None:
            out.append((0, "", 0))
        else:
            out.append((2, str(v), 0))
    return tuple(out)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None or isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> tuple[bool, str]:
    """Whether two bags of rows match (order ignored); a short reason when not."""
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    if len(a) != len(b):
        return False, f"{len(a)} rows against {len(b)}"
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_close(p, q) for p, q in zip(x, y)):
            return False, f"first difference: {x} against {y}"
    return True, ""
