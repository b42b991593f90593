"""A plain-Python model of the weekly loads, applied one at a time.

Used only as a brute-force oracle for the one-pass Spark replay: it follows the load
rules literally, row by row, with no shortcut.
"""

from __future__ import annotations

from collections.abc import Sequence


def _order(rows: list[dict], version: str | None, rest: Sequence[str]) -> list[dict]:
    """Greatest version first, NULL last; ties by the rest ascending, NULL last."""
    out = list(rows)
    for c in reversed(rest):
        out.sort(key=lambda r: (r[c] is None, r[c] if r[c] is not None else 0))
    if version:
        out.sort(key=lambda r: (r[version] is not None, r[version] if r[version] is not None else 0), reverse=True)
    return out


def apply_load(stored: list[dict], batch: list[dict], key: str, columns: Sequence[str],
               version: str | None = "updated_at", guarded: bool = True) -> list[dict]:
    rest = [c for c in columns if c not in (key, version)]
    groups: dict = {}
    for r in batch:
        if r[key] is not None:
            groups.setdefault(r[key], []).append(r)
    winners = {k: _order(g, version, rest)[0] for k, g in groups.items()}
    stored_keys = {r[key] for r in stored if r[key] is not None}
    out = []
    for r in stored:
        w = winners.get(r[key]) if r[key] is not None else None
        if w is not None:
            if not guarded or (r[version] is not None and w[version] is not None and r[version] <= w[version]):
                r = {c: (r[c] if c == key or c not in w else w[c]) for c in columns}
        out.append(r)
    for r in batch:
        if r[key] is None or r[key] not in stored_keys:
            out.append({c: r.get(c) for c in columns})
    return out


def replay(rows: list[dict], key: str, columns: Sequence[str], version: str | None = "updated_at",
           guarded: bool = True, load: str = "load_no") -> list[dict]:
    stored: list[dict] = []
    for n in sorted({r[load] for r in rows}):
        stored = apply_load(stored, [r for r in rows if r[load] == n], key, columns, version, guarded)
    return stored


def snapshots(rows: list[dict], key: str, columns: Sequence[str], version: str = "updated_at",
              load: str = "load_no") -> list[dict]:
    """History rows after snapshotting the stored table once after every load."""
    rest = [c for c in columns if c not in (key, version)]
    stored: list[dict] = []
    history: dict = {}
    for n in sorted({r[load] for r in rows}):
        stored = apply_load(stored, [r for r in rows if r[load] == n], key, columns, version)
        groups: dict = {}
        for r in stored:
            if r[key] is not None:
                groups.setdefault(r[key], []).append(r)
        for k, g in groups.items():
            s = _order(g, version, rest)[0]
            versions = history.get(k)
            if versions is None:
                history[k] = [dict(s, valid_from=s[version], valid_to=None)]
                continue
            current = versions[-1]
            if current["valid_from"] is not None and s[version] is not None and s[version] > current["valid_from"]:
                current["valid_to"] = s[version]
                versions.append(dict(s, valid_from=s[version], valid_to=None))
    return [v for vs in history.values() for v in vs]


def staged(stored: list[dict], columns: Sequence[str], key: str = "booking_id", version: str = "updated_at") -> list[dict]:
    """Staging rules: trim ids (spaces only), lower-case status, newest row per trimmed id."""
    cleaned = []
    for r in stored:
        r = dict(r)
        for c in ("booking_id", "customer_id", "worker_id"):
            if r.get(c) is not None:
                r[c] = r[c].strip(" ")
        if r.get("status") is not None:
            r["status"] = r["status"].lower()
        cleaned.append(r)
    rest = [c for c in columns if c not in (key, version)]
    groups: dict = {}
    for r in cleaned:
        groups.setdefault(r[key], []).append(r)
    return [_order(g, version, rest)[0] for g in groups.values()]


def daily_counts(stg: list[dict]) -> dict:
    out: dict = {}
    for r in stg:
        g = (r["requested_at"].date(), r["city"])
        t = out.setdefault(g, [0, 0, 0])
        t[0] += 1
        t[1] += r["status"] == "completed"
        t[2] += r["status"] == "canceled"
    return out


def counts_after_each_load(rows: list[dict], columns: Sequence[str], load: str = "load_no") -> dict:
    stored: list[dict] = []
    out = {}
    for n in sorted({r[load] for r in rows}):
        stored = apply_load(stored, [r for r in rows if r[load] == n], "booking_id", columns)
        out[n] = daily_counts(staged(stored, columns))
    return out
