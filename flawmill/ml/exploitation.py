"""Predict which advisories will be listed as exploited, using features available at publication."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit, trim, upper, when, year, zeroifnull

from flawmill.functions.columns import alias_columns
from flawmill.ml.training import (
    FIRST_TEST_YEAR,
    Experiment,
    is_test,
    is_train,
    split_by_year,
)
from flawmill.operators.current import current_advisories
from flawmill.operators.frames import materialise_with_stats
from flawmill.schemas import IMPACT_COLUMNS
from flawmill.sources.tables import read_table
from flawmill.sources.warehouse import Workspace

# Triage and KEV columns are excluded to avoid target leakage.
CATEGORICAL_FEATURES = (
    "attack_vector",
    "attack_complexity",
    "privileges_required",
    "user_interaction",
    "scope",
    *IMPACT_COLUMNS,
    "cwe_number",
    "vendor_key",
)
# Feature hashing keeps the model size independent of vendor cardinality and handles unseen vendors.
N_HASHED_FEATURES = 2**14


def predict_kev_probabilities(
    records: DataFrame, workspace: Workspace, first_test_year: int = FIRST_TEST_YEAR
) -> DataFrame:
    """Predict each dated advisory's KEV listing probability using logistic regression trained on earlier years."""
    experiment = Experiment(workspace, "exploitation")
    label = col("label")
    features = {name: upper(trim(name)) for name in CATEGORICAL_FEATURES} | {
        "severity": zeroifnull(col("score") - 5) / 2
    }
    examples = materialise_with_stats(
        current_advisories(
            records, "published_date", "cisa_kev", "score", *CATEGORICAL_FEATURES
        )
        .dropna(subset="published_date")
        .withColumn("label", col("cisa_kev").cast("double"))
        .select(
            "cve_id",
            split_by_year(year("published_date"), label, first_test_year),
            label,
            *alias_columns(features),
        ),
        train_rate=avg(when(is_train(), label)),
        test_rate=avg(when(is_test(), label)),
    )
    train_rate, test_rate = (
        examples.totals[name] or 0.0 for name in ("train_rate", "test_rate")
    )
    if 0 < train_rate < 1:
        hasher = FeatureHasher(
            inputCols=list(features),
            outputCol="features",
            numFeatures=N_HASHED_FEATURES,
        )
        # Without standardisation, regularisation shrinks the coefficients of rare vendors more than those of common values.
        classifier = LogisticRegression(
            regParam=0.001, standardization=False, maxIter=15
        )
        scored = experiment.fit_and_score(
            Pipeline(stages=[hasher, classifier]), examples.rows
        )
        scored = scored.withColumn("probability", vector_to_array("probability")[1])
    else:
        scored = examples.rows.withColumn("probability", lit(train_rate))

    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    experiment.report(
        area_under_roc=(
            evaluator.evaluate(scored.filter(is_test())) if 0 < test_rate < 1 else None
        )
    )
    return scored.select("cve_id", "split", label.cast("boolean"), "probability")


def predict_exploitation(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Train on older advisories to predict which new ones are likely to be listed as exploited."""
    return predict_kev_probabilities(
        read_table(spark, data_dir, "year_records"),
        workspace or Workspace.scratch(spark),
    )
