"""Snapshot replay against a plain Python implementation of the run rules, on random
extract sequences (all rows are made up for the test)."""

import datetime as dt
import hashlib
import random

from historymart.plans.snapshots import replay_extracts
from historymart.sources.schemas import CUSTOMER_EXTRACTS_SCHEMA

RUNS = [dt.datetime(2024, m, 1, 2, 0) for m in (2, 3, 4, 5, 6)]
TIERS = ["Standard", "Premium", "High-Risk", "standard"]


def vkey(cid, start):
    return hashlib.md5(f"{cid}|{start.strftime('%Y-%m-%d %H:%M:%S.%f')}".encode()).hexdigest()


def fold_runs(extract_runs):
    """History as a list of [version_key, customer_id, tier, valid_from, valid_to, row]."""
    hist = []
    for i, (run, rows) in enumerate(extract_runs):
        groups = {}
        for r in rows:
            if r[0] is not None:
                groups.setdefault(r[0], set()).add(r)
        valid = {k: next(iter(v)) for k, v in groups.items()
                 if len(v) == 1 and next(iter(v))[6] is not None}
        if i == 0:
            hist = [[vkey(k, r[6]), k, r[4], r[6], None, r] for k, r in valid.items()]
            continue
        keys = {h[1] for h in hist} | set(valid)
        for k in keys:
            opens = [h for h in hist if h[1] == k and h[4] is None]
            head = max(opens, key=lambda h: (h[3], h[0])) if opens else None
            if head is not None:
                if k in valid:
                    u = valid[k][6]
                    if u > head[3]:
                        head[4] = u
                        hist.append([vkey(k, u), k, valid[k][4], u, None, valid[k]])
                elif k not in groups:
                    assert run > head[3]
                    head[4] = run
            elif k in valid:
                closes = [h[4] for h in hist if h[1] == k]
                u = valid[k][6]
                start = max([u] + closes)
                hist.append([vkey(k, start), k, valid[k][4], start, None, valid[k]])
    return sorted((h[0], h[1], h[2], h[3], h[4]) for h in hist)


def row(cid, tier, updated):
    return (cid, f"name {cid}", f"c{cid}@example.com", "city", tier, dt.date(2020, 1, 1),
            updated, dt.datetime(2024, 1, 1), False)


def random_runs(rng):
    state = {}
    runs = []
    for run in RUNS:
        rows = []
        for cid in range(1, 8):
            if rng.random() < 0.25:
                continue
            prev = state.get(cid, run - dt.timedelta(days=40))
            step = rng.choice([0, 0, 1, 5, 30, -3])
            updated = min(prev + dt.timedelta(days=step, hours=rng.randint(0, 5)),
                          run - dt.timedelta(hours=1))
            state[cid] = max(prev, updated)
            r = row(cid, rng.choice(TIERS), updated)
            rows.append(r)
            if rng.random() < 0.15:
                rows.append(r)  # a byte-identical repeat
            if rng.random() < 0.08:
                rows.append(row(cid, "Premium" if r[4] != "Premium" else "Standard", updated))
        if rng.random() < 0.5:
            rows.append(row(None, "Standard", run - dt.timedelta(days=2)))
        if rng.random() < 0.5:
            rows.append(row(8, "Standard", None))
        runs.append((run, rows))
    return runs


def test_replay_matches_reference_on_random_sequences(spark, tmp_path):
    rng = random.Random(11)
    for case in range(5):
        runs = random_runs(rng)
        extracts = spark.createDataFrame(
            [r + (run,) for run, rows in runs for r in rows], CUSTOMER_EXTRACTS_SCHEMA)
        out = replay_extracts(spark, None, extracts, str(tmp_path / f"case{case}"))
        got = sorted((r.version_key, r.customer_id, r.risk_tier, r.valid_from, r.valid_to)
                     for r in out.collect())
        assert got == fold_runs(runs), case
