"""Loan approval model: logistic regression on applicant attributes with Spark ML.

Training and scoring are distributed: categorical attributes are indexed and
one-hot encoded, credit history and dependents stay numeric with a missing flag,
and every application (labelled or not) is scored with its approval probability.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATEGORICAL = ["gender", "married", "education", "self_employed", "property_area", "income"]
NUMERIC = ["dependents", "credit_history"]


def _features(loans: DataFrame) -> DataFrame:
    cols = {c: F.coalesce(F.col(c).cast("string"), F.lit("(missing)")) for c in CATEGORICAL}
    for c in NUMERIC:
        cols[f"{c}_value"] = F.coalesce(F.col(c).cast("double"), F.lit(0.0))
        cols[f"{c}_missing"] = F.col(c).isNull().cast("double")
    cols["label"] = F.when(F.col("status") == "Y", 1.0).when(F.col("status") == "N", 0.0)
    return loans.withColumns(cols)


def approval_pipeline(reg_param: float = 0.01) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    numeric = [f"{c}_{s}" for c in NUMERIC for s in ("value", "missing")]
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + numeric, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=25, tol=1e-5)
    return Pipeline(stages=indexers + [encoder, assembler, lr])


def train_approval_model(loans: DataFrame, reg_param: float = 0.01) -> PipelineModel:
    """Fit on applications whose status is 'Y' or 'N'."""
    labelled = _features(loans).where(F.col("label").isNotNull())
    return approval_pipeline(reg_param).fit(labelled)


def score_applications(model: PipelineModel, loans: DataFrame) -> DataFrame:
    """application_id, status, approval_probability and the predicted status per application."""
    scored = model.transform(_features(loans))
    prob = vector_to_array("probability")[1]
    return scored.select("application_id", "status", prob.alias("approval_probability"),
                         F.when(prob >= 0.5, "Y").otherwise("N").alias("predicted_status"))


def loan_approval_model(loans: DataFrame, reg_param: float = 0.01) -> DataFrame:
    """Train on the labelled applications and score every application."""
    return score_applications(train_approval_model(loans, reg_param), loans)
