"""The loan approval model beats the majority-class baseline on held-out applications."""

from pyspark.sql import functions as F

from cardflow.plans import model
from cardflow.plans.inputs import Inputs
from conftest import data_dir


def test_held_out_accuracy(spark):
    loans = Inputs(spark, data_dir("sf0.1")).loans
    labelled = loans.where(F.col("status").isin("Y", "N"))
    train, test = labelled.randomSplit([0.8, 0.2], seed=11)
    fitted = model.train_approval_model(train)
    scored = model.score_applications(fitted, test)
    acc = scored.select(F.avg((F.col("predicted_status") == F.col("status")).cast("double"))).first()[0]
    majority = max(test.where("status = 'Y'").count(), test.where("status = 'N'").count()) / test.count()
    assert acc > majority
    probs = scored.agg(F.min("approval_probability"), F.max("approval_probability")).first()
    assert 0.0 <= probs[0] <= probs[1] <= 1.0


def test_every_application_is_scored(spark):
    loans = Inputs(spark, data_dir("odd")).loans
    out = model.loan_approval_model(loans)
    assert out.count() == loans.count()
    assert out.where(F.col("approval_probability").isNull()).count() == 0
