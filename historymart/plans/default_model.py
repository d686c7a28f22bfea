"""Default propensity: a Spark ML pipeline on the at-origination loan facts.

Features are taken from the fact row as it stood at origination (tier, loan type,
principal, origination date, the version's age and payload flags); the current status
is only the label. Training and scoring are distributed Spark ML stages.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from historymart.functions.columns import trim_whitespace
from historymart.sources.schemas import LOAN_STATUSES

HOLDOUT_MODULUS = 5
CATEGORICAL = ["tier_f", "loan_type_f"]
NUMERIC = ["log_principal", "origination_year", "origination_month", "version_age_days",
           "principal_missing", "date_missing", "unresolved"]


def prepare(facts: DataFrame) -> DataFrame:
    """One labelled row per loan with status exactly active, closed or defaulted."""
    one = facts.groupBy("loan_id").agg(F.min(F.struct(
        F.col("customer_snapshot_key").isNull().alias("_unres"), "customer_snapshot_key",
        "loan_type", "principal_amount", "origination_date", "status",
        "risk_tier_at_origination", "valid_from")).alias("_r")).select("loan_id", "_r.*")
    rows = one.where(F.col("status").isin(LOAN_STATUSES))
    amount = F.col("principal_amount").cast("double")
    date = F.col("origination_date")
    return rows.select(
        "loan_id",
        (F.col("status") == "defaulted").cast("double").alias("label"),
        F.coalesce(F.lower(trim_whitespace("risk_tier_at_origination")), F.lit("none"))
        .alias("tier_f"),
        F.coalesce(F.lower(trim_whitespace("loan_type")), F.lit("none")).alias("loan_type_f"),
        F.coalesce(F.log1p(F.greatest(amount, F.lit(0.0))), F.lit(0.0)).alias("log_principal"),
        F.coalesce(F.year(date), F.lit(2023)).cast("double").alias("origination_year"),
        F.coalesce(F.month(date), F.lit(6)).cast("double").alias("origination_month"),
        F.coalesce(F.datediff(date, F.to_date("valid_from")), F.lit(0)).cast("double")
        .alias("version_age_days"),
        amount.isNull().cast("double").alias("principal_missing"),
        date.isNull().cast("double").alias("date_missing"),
        F.col("_unres").cast("double").alias("unresolved"))


def pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep")
                for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + NUMERIC,
                                outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100,
                            regParam=0.001, standardization=True)
    return Pipeline(stages=[*indexers, encoder, assembler, lr])


def score_holdout(spark: SparkSession, facts: DataFrame, root: str) -> DataFrame:
    """Fit on the loans outside the holdout, score those in it, and store both below ``root``.
    The prepared rows are stored first, so that no step of the fit repeats the fact join."""
    prepare(facts).write.parquet(f"{root}/features")
    data = spark.read.parquet(f"{root}/features")
    holdout = F.pmod(F.col("loan_id"), F.lit(HOLDOUT_MODULUS)) == 0
    train = data.where(~holdout)
    model = pipeline().fit(train)
    model.write().save(f"{root}/model")
    fitted = PipelineModel.load(f"{root}/model")
    scored = fitted.transform(data.where(holdout)).select(
        "loan_id", vector_to_array("probability")[1].alias("p_default"))
    scored.write.parquet(f"{root}/scores")
    return spark.read.parquet(f"{root}/scores")
