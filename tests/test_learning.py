"""Held-out quality of the learned models on the sf0.01 tables."""

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from spendlens import jobs
from spendlens.plans import analysis, learning


def test_extension_model_ranks_held_out_modifications(spark, data_root):
    staged = jobs.stage_transactions(spark, f"{data_root}/sf0.01")
    scored = learning.predict_schedule_extension(staged)
    labels = learning.modification_features(staged).select("transaction_key", "supplier_key", "label")
    joined = scored.join(labels, ["transaction_key", "supplier_key"])
    rows = joined.collect()
    assert rows and all(0.0 <= r.extension_probability <= 1.0 for r in rows)
    auc = BinaryClassificationEvaluator(rawPredictionCol="extension_probability", labelCol="label").evaluate(joined)
    assert auc >= 0.75
    years = {r.fiscal_year for r in learning.modification_features(staged)
             .join(scored.select("transaction_key"), "transaction_key", "left_semi").select("fiscal_year").collect()}
    assert years <= {2025, 2026}


def test_text_classifier_predicts_held_out_groups(spark, data_root):
    staged = jobs.stage_transactions(spark, f"{data_root}/sf0.01")
    predicted = learning.classify_psc_group_from_text(staged)
    truth = analysis.one_row_per_transaction(staged).select("transaction_key", "psc_group", "fiscal_year")
    joined = predicted.join(truth, "transaction_key")
    total = joined.count()
    assert total > 0 and {r.fiscal_year for r in joined.select("fiscal_year").distinct().collect()} == {2026}
    correct = joined.filter(F.col("predicted_group") == F.col("psc_group")).count()
    assert correct / total >= 0.9


def test_features_agree_when_awards_are_split(spark, data_root):
    staged = jobs.stage_transactions(spark, f"{data_root}/odd")
    usual = learning.modification_features(staged)
    split = learning.modification_features(staged, hot_award_rows=2)
    assert sorted(map(tuple, usual.collect()), key=str) == sorted(map(tuple, split.collect()), key=str)


def test_models_need_rows_to_train_on(spark, data_root):
    staged = jobs.stage_transactions(spark, f"{data_root}/sf0.001")
    for model in (learning.classify_psc_group_from_text, learning.predict_schedule_extension):
        with pytest.raises(ValueError, match="to train on"):
            model(staged.filter("fiscal_year = 2026"))
    assert learning.classify_psc_group_from_text(staged.limit(0)).count() == 0
