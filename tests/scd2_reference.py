"""A direct, row-by-row statement of the type 2 merge rules, for checking the Spark job on
small inputs."""

from __future__ import annotations

import datetime as dt

_EARLIEST = dt.date.min


def _start(d):
    return _EARLIEST if d is None else d


def scd2_reference(dim_rows, update_rows):
    """``dim_rows``: (customerId, address, effectiveDate, endDate[, is_current]) tuples;
    ``update_rows``: (customerId, address, effectiveDate).  Returns (dimension rows with
    is_current, rejected (customerId, address, effectiveDate, reason) rows)."""
    dim = {tuple(r[:4]) for r in dim_rows}
    updates = set(tuple(r[:3]) for r in update_rows)
    by_cust = {}
    for r in dim:
        by_cust.setdefault(r[0], []).append(r)
    latest = {}
    for c, rows in by_cust.items():
        # Greatest start (NULL lowest), then open before closed, then larger end, then
        # smallest address (NULL lowest).
        def key(r):
            return (_start(r[2]), r[3] is None, r[3] or _EARLIEST,
                    tuple() if r[1] is None else (1, tuple(-ord(ch) for ch in r[1])))
        best = max(rows, key=key)
        ties = [r for r in rows if (_start(r[2]), r[3] is None, r[3] or _EARLIEST)
                == (_start(best[2]), best[3] is None, best[3] or _EARLIEST)]
        ties.sort(key=lambda r: (r[1] is not None, r[1] or ""))
        latest[c] = ties[0]
    same_day = {}
    for c, a, d in updates:
        if d is not None:
            same_day.setdefault((c, d), set()).add(a)
    rejected, accepted = [], {}
    for c, a, d in updates:
        lat = latest.get(c)
        if d is None:
            reason = "missing_effective_date"
        elif len(same_day[(c, d)]) > 1:
            reason = "conflicting_update_same_date"
        elif lat is not None and lat[2] is not None and d <= lat[2]:
            reason = "not_after_latest_version"
        elif lat is not None and lat[3] is not None and d < lat[3]:
            reason = "before_end_of_closed_version"
        else:
            reason = None
        if reason:
            rejected.append((c, a, d, reason))
        else:
            accepted.setdefault(c, []).append((c, a, d))
    out = set(dim)
    for c, ups in accepted.items():
        ups.sort(key=lambda r: r[2])
        lat = latest.get(c)
        in_force = (lat[1],) if lat is not None and lat[3] is None else None
        open_row = lat if lat is not None and lat[3] is None else None
        for _, a, d in ups:
            if in_force is not None and in_force[0] == a:
                continue
            if open_row is not None:
                out.discard(open_row)
                out.add(open_row[:3] + (d,))
            open_row = (c, a, d, None)
            out.add(open_row)
            in_force = (a,)
    dimension = [r + (r[3] is None,) for r in out]
    return dimension, rejected
