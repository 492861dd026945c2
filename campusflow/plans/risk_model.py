"""Dropout-prediction model trained on the gold student features.

The rule-based ``risk_score`` of the gold table is a fixed heuristic; this
job learns the weights instead.  Each student with a roster status is labelled
(an inactive student counts as dropped out - the only outcome the roster
records), the gold features are assembled into a vector with indicators for
missing grades or attendance, and a logistic regression is fitted with Spark
ML, whose optimizer aggregates gradients across the cluster.  A deterministic
hash of the student id holds out a share of the labelled students, so the
model's accuracy can be measured on students it never saw; every gold
student is then scored.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.functions.timestamps import DEFAULT_AS_OF
from campusflow.plans import academic
from campusflow.session import run_dir, use_utc
from campusflow.sources.tables import read_input

FEATURE_COLUMNS = [
    "avg_grade_filled",
    "grades_count_filled",
    "attendance_rate_filled",
    "has_grades",
    "has_attendance",
]
HOLDOUT_BUCKETS = 5  # one bucket in five is held out
REG_PARAM = 0.01


def model_inputs(features: DataFrame, roster: DataFrame) -> DataFrame:
    """Gold features with missing values filled, indicator columns, label and hold-out flag.

    Students with a NULL id are left out; students missing from the roster
    (or with an unknown status) get a NULL label and are scored only.
    """
    status = roster.select("student_id", F.when(F.col("active").isNotNull(), (~F.col("active")).cast("double")).alias("label"))
    g, a = F.col("avg_grade_last_30d"), F.col("attendance_rate_30d")
    return (
        features.where(F.col("student_id").isNotNull())
        .join(status, "student_id", "left")
        .select(
            "student_id",
            "label",
            F.coalesce(g, F.lit(0.0)).alias("avg_grade_filled"),
            F.coalesce(F.col("grades_count_30d").cast("double"), F.lit(0.0)).alias("grades_count_filled"),
            F.coalesce(a, F.lit(0.0)).alias("attendance_rate_filled"),
            g.isNotNull().cast("double").alias("has_grades"),
            a.isNotNull().cast("double").alias("has_attendance"),
            (F.pmod(F.xxhash64("student_id"), F.lit(HOLDOUT_BUCKETS)) == 0).alias("held_out"),
        )
    )


def fit(inputs: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS) -> PipelineModel:
    """Fit the scaler and logistic regression on labelled, not held-out students."""
    train = inputs.where(F.col("label").isNotNull() & ~F.col("held_out"))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(columns), outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=REG_PARAM, maxIter=50),
        ]
    )
    return pipeline.fit(train)


def score(model: PipelineModel, inputs: DataFrame) -> DataFrame:
    """Dropout probability and predicted class for every input student."""
    scored = model.transform(inputs)
    return scored.select(
        "student_id",
        vector_to_array("probability")[1].alias("dropout_probability"),
        (F.col("prediction") == 1.0).alias("predicted_dropout"),
        F.col("label").cast("boolean").alias("dropped_out"),
        "held_out",
    )


def fit_and_save(inputs: DataFrame, path: str, columns: Sequence[str] = FEATURE_COLUMNS) -> PipelineModel:
    """Fit the model, store it at ``path`` and return the stored copy.

    The stored copy carries no training summary, which would otherwise hold a
    reference to the session inside every scoring task.
    """
    fit(inputs, columns).write().save(path)
    return PipelineModel.load(path)


def run_dropout_risk_model(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Train on the gold snapshot and roster status, store the model, then score every gold student."""
    use_utc(spark)
    inputs = model_inputs(
        academic.run_student_features(spark, root, as_of), read_input(spark, root, "student_roster")
    )
    model = fit_and_save(inputs, f"{run_dir(spark, 'dropout_risk_model')}/model")
    return score(model, inputs)
