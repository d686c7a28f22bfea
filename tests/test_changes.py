"""The windowed change-feed fold against a plain sequential fold (brute force)."""

import datetime as dt
import hashlib
import random

from historymart.operators.changes import apply_changes, replica_after_changes
from historymart.plans.changes import merge_changes
from historymart.sources.schemas import CUSTOMER_CDC_SCHEMA, CUSTOMER_HISTORY_SCHEMA

T0 = dt.datetime(2024, 6, 1, 2, 0)


def vkey(cid, start):
    text = f"{cid}|{start.strftime('%Y-%m-%d %H:%M:%S.%f')}"
    return hashlib.md5(text.encode()).hexdigest()


def sequential(history_rows, change_rows):
    """Plain fold, one change at a time, straight from the rules."""
    rows = [list(r) for r in history_rows]
    by_key = {}
    for ch in sorted(change_rows, key=lambda c: c[0]):
        by_key.setdefault(ch[1], []).append(ch)
    for cid, chs in by_key.items():
        for (_, _, op, changed, received, name, email, city, tier, since, upd, deleted) in chs:
            mine = [r for r in rows if r[1] == cid]
            open_rows = [r for r in mine if r[11] is None]
            head = max(open_rows, key=lambda r: (r[10], r[0])) if open_rows else None
            if op == "delete":
                if head is not None:
                    head[11] = changed
                continue
            if upd is None:
                continue
            if head is not None:
                if upd > head[10]:
                    head[11] = upd
                    start = upd
                else:
                    continue
            else:
                closed = [r[11] for r in mine if r[11] is not None]
                start = max([upd] + closed) if closed else upd
            rows.append([vkey(cid, start), cid, name, email, city, tier, since, upd, received,
                         deleted, start, None])
    return sorted(tuple(r) for r in rows)


def random_case(rng, n_keys=6, n_changes=40):
    history, changes = [], []
    for cid in range(1, n_keys + 1):
        kind = rng.choice(["open", "two open", "closed", "none"])
        if kind == "none":
            continue
        vf = T0 - dt.timedelta(days=rng.randint(5, 50))
        vt = None if "open" in kind else vf + dt.timedelta(days=rng.randint(1, 4))
        history.append((vkey(cid, vf), cid, "n", "e", "c", "Standard", dt.date(2020, 1, 1), vf,
                        T0, False, vf, vt))
        if kind == "two open":
            later = vf + dt.timedelta(days=rng.randint(1, 4))
            history.append((vkey(cid, later), cid, "n", "e", "c", "Premium", dt.date(2020, 1, 1), later,
                            T0, False, later, None))
    for i in range(n_changes):
        cid = rng.randint(1, n_keys)
        changed = T0 + dt.timedelta(hours=rng.randint(0, 2000))
        op = rng.choice(["insert", "update", "update", "update", "delete"])
        received = changed + dt.timedelta(seconds=rng.randint(0, 5000))
        if op == "delete":
            changes.append((1000 + i, cid, op, changed, received) + (None,) * 7)
        else:
            upd = changed - dt.timedelta(hours=rng.randint(0, 300))
            changes.append((1000 + i, cid, op, changed, received, "n", "e", "c",
                            rng.choice(["Standard", "Premium", "High-Risk"]),
                            dt.date(2020, 1, 1), upd, False))
    return history, changes


def test_windowed_fold_equals_sequential_fold(spark):
    rng = random.Random(7)
    for _ in range(6):
        history, changes = random_case(rng)
        h = spark.createDataFrame(history, CUSTOMER_HISTORY_SCHEMA)
        c = spark.createDataFrame(changes, CUSTOMER_CDC_SCHEMA)
        got = sorted(tuple(r) for r in apply_changes(h, c).collect())
        assert got == sequential(history, changes)


def test_replica_last_change_wins(spark):
    cols = ["customer_id", "full_name", "email", "city", "risk_tier", "member_since",
            "updated_at", "is_deleted"]
    current = spark.createDataFrame(
        [(1, "a", "e", "c", "Standard", dt.date(2020, 1, 1), T0, False),
         (2, "b", "e", "c", "Premium", dt.date(2020, 1, 1), T0, False)],
        "customer_id bigint, full_name string, email string, city string, risk_tier string, "
        "member_since date, updated_at timestamp_ntz, is_deleted boolean")
    later = T0 + dt.timedelta(days=1)
    changes = spark.createDataFrame([
        (10, 1, "update", later, later, "a", "e", "c", "High-Risk", dt.date(2020, 1, 1), later, False),
        (11, 1, "delete", later, later) + (None,) * 7,
        (12, 2, "update", later, later, "b", "e", "c", "Standard", dt.date(2020, 1, 1), later, False),
        (13, 3, "insert", later, later, "z", "e", "c", "Premium", dt.date(2020, 1, 1), later, False),
    ], CUSTOMER_CDC_SCHEMA)
    out = replica_after_changes(current, changes, columns=cols)
    got = {r.customer_id: r.risk_tier for r in out.collect()}
    assert got == {2: "Standard", 3: "Premium"}
    again = replica_after_changes(out, changes, columns=cols)
    assert sorted(again.collect()) == sorted(out.collect())


def test_merge_goes_on_after_a_restart_with_late_changes(spark, tmp_path):
    start = spark.createDataFrame(
        [(n, "a", "e", "c", "Standard", dt.date(2020, 1, 1), T0, False) for n in (1, 2, 3)],
        "customer_id bigint, full_name string, email string, city string, risk_tier string, "
        "member_since date, updated_at timestamp_ntz, is_deleted boolean")

    def merged(*changes):
        image = ("a", "e", "c")
        rows = [(number, key, op, T0, T0) + ((None,) * 7 if op == "delete" else
                                             (*image, tier, dt.date(2020, 1, 1), T0, False))
                for number, key, op, tier in changes]
        out = merge_changes(start, spark.createDataFrame(rows, CUSTOMER_CDC_SCHEMA), str(tmp_path))
        return {r.customer_id: r.risk_tier for r in out.collect()}

    first = [(20, 1, "update", "Premium"), (21, 2, "delete", None)]
    assert merged(*first) == {1: "Premium", 3: "Standard"}
    assert merged(*first) == {1: "Premium", 3: "Standard"}
    # Late: older than what customers 1 and 2 have seen, but new to customers 3 and 4.
    late = [(10, 1, "update", "High-Risk"), (11, 2, "update", "High-Risk"),
            (12, 3, "update", "High-Risk"), (13, 4, "insert", "Premium")]
    assert merged(*late) == {1: "Premium", 3: "High-Risk", 4: "Premium"}
