"""Comparing results as bags of rows."""

from __future__ import annotations

import math


def same_rows(got, want, rel: float = 1e-9) -> bool:
    """Bags of rows equal up to a relative float tolerance; NaN equals NaN."""
    if len(got) != len(want):
        return False
    ga, wa = _sorted(got), _sorted(want)
    for ra, rb in zip(ga, wa):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, (float, int)) and not isinstance(y, bool):
                if math.isnan(x) or (isinstance(y, float) and math.isnan(y)):
                    if not (math.isnan(x) and isinstance(y, float) and math.isnan(y)):
                        return False
                elif not math.isclose(x, float(y), rel_tol=rel, abs_tol=1e-12):
                    return False
            elif isinstance(y, float) and isinstance(x, int) and not isinstance(x, bool):
                if not math.isclose(float(x), y, rel_tol=rel, abs_tol=1e-12):
                    return False
            elif x != y:
                return False
    return True


def _sorted(rows):
    keyed = sorted(zip(normalise(rows, 12, keep_order=True), rows), key=lambda kv: repr(kv[0]))
    return [r for _, r in keyed]


def normalise(rows, digits: int = 9, keep_order: bool = False):
    """Rows as sortable tuples: floats rounded to ``digits`` significant digits, NaN and NULL made comparable."""
    out = []
    for r in rows:
        t = []
        for v in r:
            if isinstance(v, float):
                if math.isnan(v):
                    t.append((2, "nan"))
                elif math.isinf(v):
                    t.append((1, str(v)))
                else:
                    t.append((1, float(f"{v:.{digits}g}")))
            elif v is None:
                t.append((0, ""))
            elif isinstance(v, bool):
                t.append((1, int(v)))
            elif isinstance(v, int):
                t.append((1, float(v)))
            else:
                t.append((1, v))
        out.append(tuple(t))
    return out if keep_order else sorted(out, key=repr)
