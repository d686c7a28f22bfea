"""Small hand-built inputs for the tests (all names and values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from historymart.sources.schemas import (
    CUSTOMER_CDC_SCHEMA,
    CUSTOMER_EXTRACTS_SCHEMA,
    CUSTOMER_HISTORY_SCHEMA,
    CUSTOMER_SCHEMA,
    LOANS_SCHEMA,
)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def customer(cid, tier, updated, *, deleted=False, name=None, synced="2024-01-01 00:00:00"):
    return (cid, name or f"Customer {cid}", f"c{cid}@example.com", "Springfield", tier,
            d("2020-01-01"), ts(updated) if updated else None, ts(synced), deleted)


def extract_df(spark, rows, run=None):
    if run is None:
        return spark.createDataFrame(rows, CUSTOMER_SCHEMA)
    return spark.createDataFrame([r + (ts(run),) for r in rows], CUSTOMER_EXTRACTS_SCHEMA)


def history_df(spark, rows):
    return spark.createDataFrame(rows, CUSTOMER_HISTORY_SCHEMA)


def loans_df(spark, rows):
    """rows: (loan_id, customer_id, principal, date[, loan_type, status, synced])."""
    out = []
    for r in rows:
        loan_id, cid, amount, date = r[:4]
        loan_type = r[4] if len(r) > 4 else "Personal"
        status = r[5] if len(r) > 5 else "active"
        synced = r[6] if len(r) > 6 else "2024-06-01 00:00:00"
        out.append((loan_id, cid, loan_type, None if amount is None else Decimal(amount),
                    d(date) if date else None, status, ts(synced)))
    return spark.createDataFrame(out, LOANS_SCHEMA)


def cdc_df(spark, rows):
    """rows: (change_id, customer_id, op, changed_at, received_at, tier, updated_at)."""
    out = []
    for change_id, cid, op, changed, received, tier, updated in rows:
        if op == "delete":
            image = (None, None, None, None, None, None, None)
        else:
            image = (f"Customer {cid}", f"c{cid}@example.com", "Springfield", tier,
                     d("2020-01-01"), ts(updated), False)
        out.append((change_id, cid, op, ts(changed), ts(received)) + image)
    return spark.createDataFrame(out, CUSTOMER_CDC_SCHEMA)


# The golden scenario: three extracts of six customers, all dates in 2024.
RUN1, RUN2, RUN3 = "2024-02-01 00:00:00", "2024-03-01 12:00:00", "2024-04-01 06:00:00"
EXTRACT1 = [
    customer(1, "High-Risk", "2024-01-10 09:00:00"),
    customer(2, "Standard", "2024-01-10 09:00:00"),
    customer(3, "Premium", "2024-01-10 09:00:00"),
    customer(4, "Standard", "2024-01-10 09:00:00"),
    customer(5, "Premium", "2024-01-10 09:00:00", deleted=True),
]
EXTRACT2 = [
    customer(1, "Standard", "2024-02-15 14:00:00"),
    customer(2, "Standard", "2024-02-20 10:00:00"),
    customer(3, "Premium", "2024-01-10 09:00:00"),
    customer(4, "High-Risk", "2024-01-10 09:00:00"),
    customer(5, "Premium", "2024-01-10 09:00:00", deleted=True),
    customer(6, "High-Risk", "2024-03-01 08:00:00"),
]
EXTRACT3 = [
    customer(1, "Standard", "2024-02-15 14:00:00"),
    customer(2, "Standard", "2024-02-20 10:00:00"),
    customer(4, "High-Risk", "2024-01-10 09:00:00"),
    customer(5, "Premium", "2024-01-10 09:00:00", deleted=True),
    customer(6, "Standard", "2024-03-01 15:00:00"),
]
GOLDEN_HISTORY = {
    (1, "High-Risk", "2024-01-10 09:00:00", "2024-02-15 14:00:00"),
    (1, "Standard", "2024-02-15 14:00:00", None),
    (2, "Standard", "2024-01-10 09:00:00", "2024-02-20 10:00:00"),
    (2, "Standard", "2024-02-20 10:00:00", None),
    (3, "Premium", "2024-01-10 09:00:00", "2024-04-01 06:00:00"),
    (4, "Standard", "2024-01-10 09:00:00", None),
    (5, "Premium", "2024-01-10 09:00:00", None),
    (6, "High-Risk", "2024-03-01 08:00:00", "2024-03-01 15:00:00"),
    (6, "Standard", "2024-03-01 15:00:00", None),
}
GOLDEN_LOANS = [
    (101, 1, "100.00", "2024-01-09"),
    (102, 1, "200.00", "2024-01-10"),
    (103, 1, "400.00", "2024-02-14"),
    (104, 1, "800.00", "2024-02-15"),
    (105, 2, "1600.00", "2024-02-01"),
    (106, 3, "3200.00", "2024-03-31"),
    (107, 3, "6400.00", "2024-04-01"),
    (108, 4, "12800.00", "2024-03-15"),
    (109, 5, "25600.00", "2024-03-15"),
    (110, 6, "51200.00", "2024-03-01"),
    (111, 99, "0.25", "2024-03-15"),
]
GOLDEN_REPORT = [
    ("Deleted / Unresolved", Decimal("9600.25"), Decimal("0.00"), Decimal("-9600.25"), 3, 0),
    ("High-Risk", Decimal("0.00"), Decimal("600.00"), Decimal("600.00"), 0, 2),
    ("Premium", Decimal("25600.00"), Decimal("28800.00"), Decimal("3200.00"), 1, 2),
    ("Standard", Decimal("67100.00"), Decimal("66400.00"), Decimal("-700.00"), 7, 4),
]


def interval_set(df):
    def fmt(v):
        return None if v is None else v.strftime("%Y-%m-%d %H:%M:%S")
    return {(r.customer_id, r.risk_tier, fmt(r.valid_from), fmt(r.valid_to))
            for r in df.collect()}
