"""Validated loads: extract rows per key, current loans, de-duplicated change feed.

Every function here is one aggregation whose partial (map-side) step collapses repeated
deliveries before the shuffle, so a key or a group of byte-identical copies holding a
large share of the rows does not land whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from historymart.sources.schemas import CDC_COLUMNS, CUSTOMER_COLUMNS, LOAN_COLUMNS


def classify_extract(rows: DataFrame, *, key: str = "customer_id",
                     updated_at: str = "updated_at",
                     columns: Sequence[str] = CUSTOMER_COLUMNS,
                     by: Sequence[str] = ()) -> DataFrame:
    """One row per non-NULL key (per ``by`` group, e.g. per extract run): ``is_valid`` and
    the key's row.

    A key is valid when all its rows are byte-identical (repeats count once) and its
    ``updated_at`` is not NULL. A key with several distinct rows, or with a NULL
    ``updated_at``, is present but invalid (quarantined); its payload columns are then
    not meaningful. Rows with a NULL key are not keys and are left out.

    Validity is decided with the min and max of the whole row: they are equal exactly
    when every row of the key is the same row.
    """
    payload = [c for c in columns if c != key]
    row = F.struct(*payload)
    grouped = (rows.where(F.col(key).isNotNull())
               .groupBy(*by, key)
               .agg(F.min(row).alias("_lo"), F.max(row).alias("_hi")))
    is_valid = F.col("_lo").eqNullSafe(F.col("_hi")) & F.col(f"_lo.{updated_at}").isNotNull()
    return grouped.select(*by, key, is_valid.alias("is_valid"),
                          *[F.col(f"_lo.{c}").alias(c) for c in payload])


def valid_extract_rows(rows: DataFrame, *, key: str = "customer_id",
                       updated_at: str = "updated_at",
                       columns: Sequence[str] = CUSTOMER_COLUMNS,
                       by: Sequence[str] = ()) -> DataFrame:
    """The valid rows of an extract (see :func:`classify_extract`), one per key and group."""
    state = classify_extract(rows, key=key, updated_at=updated_at, columns=columns, by=by)
    return state.where("is_valid").select(*by, *columns)


def doubtful_keys(rows: DataFrame, *, key: str = "customer_id", updated_at: str = "updated_at") -> DataFrame:
    """The keys, as ``_key``, whose rows may have to be quarantined: NULL, keys with several rows and
    keys with a NULL change stamp."""
    return (rows.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_rows"), F.count(updated_at).alias("_stamped"))
            .where("_key is null or _rows > 1 or _stamped = 0").select("_key"))


def quarantine_reasons(rows: DataFrame, *, key: str = "customer_id",
                       updated_at: str = "updated_at",
                       columns: Sequence[str] = CUSTOMER_COLUMNS,
                       by: Sequence[str] = ("extracted_at",)) -> DataFrame:
    """Why extract rows were quarantined: one row per (``by``, key, reason) with a count.

    Reasons: ``null_key`` (rows with a NULL key, reported under a NULL key),
    ``null_updated_at`` (rows with a NULL change stamp), ``conflicting`` (all rows of a
    key that has two or more distinct rows) and ``repeated`` (byte-identical copies
    beyond the first).
    """
    # Copies of one row collapse map-side first; the second aggregation sees distinct rows.
    distinct_rows = rows.groupBy(*by, *columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = distinct_rows.groupBy(*by, key).agg(
        F.count(F.lit(1)).alias("_distinct"),
        F.sum("_copies").alias("_rows"),
        F.sum(F.col("_copies") - 1).alias("_repeated"),
        F.sum(F.when(F.col(updated_at).isNull(), F.col("_copies")).otherwise(0))
        .alias("_null_updated"),
    )
    k = F.col(key)

    def reason(name: str, count: Column) -> Column:
        return F.struct(F.lit(name).alias("reason"), count.cast("bigint").alias("rows"))

    reasons = F.array(
        F.when(k.isNull(), reason("null_key", F.col("_rows"))),
        F.when(F.col("_null_updated") > 0, reason("null_updated_at", F.col("_null_updated"))),
        F.when(k.isNotNull() & (F.col("_distinct") > 1), reason("conflicting", F.col("_rows"))),
        F.when(F.col("_repeated") > 0, reason("repeated", F.col("_repeated"))),
    )
    return (per_key.select(*by, key, F.explode(F.array_compact(reasons)).alias("_r"))
            .select(*by, key, "_r.reason", "_r.rows"))


def quarantined_rows(rows: DataFrame, *, key: str = "customer_id",
                     updated_at: str = "updated_at",
                     columns: Sequence[str] = CUSTOMER_COLUMNS,
                     by: Sequence[str] = ("extracted_at",)) -> DataFrame:
    """The delivered rows that are quarantined, each with its reasons (an array): rows of
    NULL keys, of keys with a NULL stamp, and of keys with conflicting rows; repeated
    copies of an otherwise valid row are kept once and not listed."""
    reasons = quarantine_reasons(rows, key=key, updated_at=updated_at, columns=columns, by=by) \
        .where(F.col("reason") != "repeated") \
        .groupBy(*by, key).agg(F.sort_array(F.collect_set("reason")).alias("reasons"))
    cond = F.lit(True)
    for c in by:
        cond = cond & (F.col(f"r.{c}") == F.col(f"q.{c}"))
    cond = cond & F.col(f"r.{key}").eqNullSafe(F.col(f"q.{key}"))
    return (rows.alias("r").join(reasons.alias("q"), cond, "inner")
            .select(*[F.col(f"r.{c}") for c in rows.columns], F.col("q.reasons")))


def latest_per_key(df: DataFrame, key: str, order_by: str,
                   columns: Sequence[str] | None = None, *, earliest: bool = False) -> DataFrame:
    """One row per ``key``: the row with the greatest (or least) ``order_by``.

    Implemented as a max (min) over a struct that leads with ``order_by``, so ties are
    broken by the remaining columns and the result never depends on row order; repeated
    deliveries are collapsed by the partial aggregation before the shuffle.
    """
    columns = list(columns or df.columns)
    rest = [c for c in columns if c not in (key, order_by)]
    packed = F.struct(F.col(order_by).alias("_o"), *rest)
    agg = F.min(packed) if earliest else F.max(packed)
    return (df.groupBy(key).agg(agg.alias("_r"))
              .select(*[F.col(key) if c == key else
                        F.col("_r._o").alias(c) if c == order_by else
                        F.col(f"_r.{c}").alias(c) for c in columns]))


def current_loans(loans: DataFrame, columns: Sequence[str] = LOAN_COLUMNS) -> DataFrame:
    """Current loans: per loan_id the delivery with the greatest synced_at, as delivered
    (nothing is repaired). Applying a delivery twice changes nothing.

    ``columns`` limits what is carried through the aggregation (loan_id and synced_at
    are always included); deliveries equal in loan_id and synced_at are identical, so any
    subset picks values of the same delivery."""
    cols = ["loan_id", *[c for c in columns if c not in ("loan_id", "synced_at")], "synced_at"]
    return latest_per_key(loans.select(*cols), "loan_id", "synced_at", cols)


def dedupe_changes(cdc: DataFrame) -> DataFrame:
    """One row per change_id: the delivery that arrived first (least received_at)."""
    return latest_per_key(cdc, "change_id", "received_at", CDC_COLUMNS, earliest=True)
