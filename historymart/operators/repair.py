"""Mending a damaged history, with a log of what was dropped or changed and why."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from historymart.functions.columns import version_key
from historymart.operators.snapshot import history_columns
from historymart.sources.schemas import CUSTOMER_COLUMNS


def one_spelling(value: Column, spellings: Sequence[str]) -> Column:
    """The spelling that ``value`` equals when case, white space and hyphens are ignored; other
    values stay."""
    def bare(text: Column) -> Column:
        return F.lower(F.regexp_replace(text, r"[\s\p{Z}\u001C-\u001F\u0085-]+", ""))

    out = value
    for spelling in spellings:
        out = F.when(bare(value) == spelling.replace("-", "").replace(" ", "").lower(), F.lit(spelling)).otherwise(out)
    return out


def repair(history: DataFrame, *, key: str = "customer_id", columns: Sequence[str] = CUSTOMER_COLUMNS,
           category: str = "risk_tier", spellings: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """``(mended, log)``: at most one version of a key at any time, and what that took.

    In this order: versions that do not end after their start are dropped; of those of one key that
    start together the first to end stays (open ones end last; of equals, the greatest row);
    a version ends when the next one starts, if not before; version keys are computed anew;
    ``category`` takes one of the ``spellings``. ``log`` has every dropped row and every changed one as
    it was, with its ``reasons``. ``history`` must hold no row twice. Mending again changes nothing."""
    cols = history_columns(columns)
    empty = F.coalesce(F.col("valid_to") <= F.col("valid_from"), F.lit(False))
    order = [F.col("valid_to").asc_nulls_last(), *[F.col(c).desc_nulls_last() for c in cols if c != "valid_to"]]
    together = Window.partitionBy(key, "valid_from", "_empty").orderBy(*order)
    ranked = history.select(*cols, empty.alias("_empty")).withColumn("_place", F.row_number().over(together))
    stays = ~F.col("_empty") & (F.col("_place") == 1)
    # Rows that go are set aside, so the next row that stays is simply the next one.
    following = Window.partitionBy(key, "_stays").orderBy("valid_from")
    ranked = ranked.withColumn("_stays", stays).withColumn("_next", F.lead("valid_from").over(following))
    late = F.col("_next").isNotNull() & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("_next")))
    new = {"valid_to": F.when(late, F.col("_next")).otherwise(F.col("valid_to")),
           "version_key": version_key(key, "valid_from"), category: one_spelling(F.col(category), spellings)}
    reasons = F.when(F.col("_empty"), F.array(F.lit("empty_interval"))).when(
        ~F.col("_stays"), F.array(F.lit("same_start"))).otherwise(F.array_compact(F.array(
            F.when(late, F.lit("overlap")),
            F.when(~new["version_key"].eqNullSafe(F.col("version_key")), F.lit("version_key")),
            F.when(~new[category].eqNullSafe(F.col(category)), F.lit("spelling")))))
    mended = ranked.where("_stays").select(*[new.get(c, F.col(c)).alias(c) for c in cols])
    return mended, ranked.select(*cols, (~F.col("_stays")).alias("dropped"), reasons.alias("reasons")).where("size(reasons) > 0")
