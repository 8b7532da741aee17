"""Models trained and scored with Spark ML: schedule-extension risk of modifications
and the product group of a base action from its description text.

Training and scoring run as distributed Spark ML pipelines; features are built with
DataFrame expressions and windows, never on the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, NaiveBayes
from pyspark.ml.feature import (
    HashingTF,
    IDF,
    IndexToString,
    OneHotEncoder,
    RegexTokenizer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config
from .. import functions as fn
from ..operators.sequence import previous_within_key, running_within_key

CATEGORICAL = ("action_type", "pricing_type", "psc_group", "agency_name", "award_type", "extent_competed")
NUMERIC = ("log_amount", "is_negative", "is_zero", "not_competed", "offers", "days_to_prior_end",
           "prior_end_known", "action_number", "days_since_first_action", "log_award_value",
           "prior_moves", "prior_extensions")


def modification_features(staged: DataFrame, extension_days: int = config.EXTENSION_DAYS,
                          hot_award_rows: int = 1_000_000) -> DataFrame:
    """Per staged transaction: attributes known on its action date plus its label.

    Award history uses only earlier actions of the award; the label is whether this
    action moved the end date out by more than ``extension_days``. Awards above
    ``hot_award_rows`` actions are ordered by a distributed sort, never in one task.
    """
    order = [F.col("action_date").asc_nulls_last(), F.col("modification_number").asc_nulls_last(),
             F.col("transaction_key").asc_nulls_last(), F.col("parent_name").asc_nulls_last()]
    end = F.col("performance_current_end_date")
    with_prior = previous_within_key(staged, "award_key", order, "performance_current_end_date",
                                     "_prior_end", hot_award_rows).withColumn(
        "end_date_moved_days", F.datediff(end, F.col("_prior_end")))
    moved_col = F.col("end_date_moved_days")
    base = running_within_key(
        with_prior, "award_key", order,
        {"_prior_moves": moved_col != 0, "_prior_extensions": moved_col > extension_days},
        "action_number", "_first_date", "action_date", hot_award_rows)
    amount = F.col("obligation_amount").cast("double")
    return base.select(
        "transaction_key", fn.supplier_key(F.col("parent_name")).alias("supplier_key"), "fiscal_year",
        "is_modification", "end_date_moved_days",
        *[F.coalesce(F.col(c), F.lit("NONE")).alias(c) for c in CATEGORICAL],
        (F.signum(amount) * F.log1p(F.abs(amount))).alias("log_amount"),
        (amount < 0).cast("double").alias("is_negative"),
        (amount == 0).cast("double").alias("is_zero"),
        F.col("is_not_competed").cast("double").alias("not_competed"),
        F.coalesce(F.col("offers_received"), F.lit(0)).cast("double").alias("offers"),
        F.coalesce(F.datediff(F.col("_prior_end"), F.col("action_date")), F.lit(0)).cast("double")
        .alias("days_to_prior_end"),
        F.col("_prior_end").isNotNull().cast("double").alias("prior_end_known"),
        F.col("action_number").cast("double").alias("action_number"),
        F.datediff(F.col("action_date"), F.col("_first_date")).cast("double").alias("days_since_first_action"),
        F.log1p(F.abs(F.coalesce(F.col("current_total_value_of_award").cast("double"), F.lit(0.0))))
        .alias("log_award_value"),
        F.col("_prior_moves").cast("double").alias("prior_moves"),
        F.col("_prior_extensions").cast("double").alias("prior_extensions"),
        (moved_col > extension_days).cast("double").alias("label"))


def extension_pipeline(max_iter: int = 40, seed: int = 7) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + list(NUMERIC), outputCol="features")
    model = GBTClassifier(featuresCol="features", labelCol="label", maxIter=max_iter, maxDepth=5, seed=seed)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def predict_schedule_extension(staged: DataFrame, train_through: int = 2024,
                               score_years: tuple[int, ...] = (2025, 2026)) -> DataFrame:
    """Probability that a modification moves the end date out by more than 30 days,
    trained on earlier fiscal years and scored on later ones."""
    feats = modification_features(staged).filter(
        F.col("is_modification") & F.col("end_date_moved_days").isNotNull())
    train = feats.filter(F.col("fiscal_year") <= train_through)
    score = feats.filter(F.col("fiscal_year").isin(*score_years))
    rows, rate = train.agg(F.count(F.lit(1)), F.avg("label")).first()
    if not rows and not score.isEmpty():
        raise ValueError(f"no modifications through fiscal year {train_through} to train on")
    if rate in (None, 0.0, 1.0):  # one label only: nothing tells rows apart
        return score.select("transaction_key", "supplier_key", F.lit(rate).cast("double").alias("extension_probability"))
    model = extension_pipeline().fit(train)
    scored = model.transform(score)
    return scored.select("transaction_key", "supplier_key",
                         vector_to_array("probability")[1].cast("double").alias("extension_probability"))


def description_pipeline(num_features: int = 1 << 18) -> Pipeline:
    tokens = RegexTokenizer(inputCol="description", outputCol="tokens", pattern="[^a-z0-9]+", toLowercase=True)
    tf = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features)
    idf = IDF(inputCol="tf", outputCol="features")
    label = StringIndexer(inputCol="psc_group", outputCol="label")
    bayes = NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=0.5)
    return Pipeline(stages=[tokens, tf, idf, label, bayes])


def classify_psc_group_from_text(staged: DataFrame, train_through: int = 2025,
                                 score_year: int = 2026) -> DataFrame:
    """Product group predicted from a base action's description (case-insensitive words),
    trained on earlier fiscal years and scored on ``score_year``."""
    from .analysis import one_row_per_transaction
    base = (one_row_per_transaction(staged)
            .filter((F.col("is_modification") == F.lit(False)) & F.col("transaction_description").isNotNull())
            .select("transaction_key", "fiscal_year", "psc_group",
                    F.col("transaction_description").alias("description")))
    train = base.filter(F.col("fiscal_year") <= train_through)
    score = base.filter(F.col("fiscal_year") == score_year)
    if train.isEmpty():
        if not score.isEmpty():
            raise ValueError(f"no descriptions through fiscal year {train_through} to train on")
        return staged.sparkSession.createDataFrame([], "transaction_key string, predicted_group string")
    model = description_pipeline().fit(train)
    labels = model.stages[3].labels
    to_group = IndexToString(inputCol="prediction", outputCol="predicted_group", labels=labels)
    scored = to_group.transform(model.transform(score))
    return scored.select("transaction_key", "predicted_group")
