"""Predict missing CVSS scores and CWE classes from the issuer's description."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    ElementwiseProduct,
    HashingTF,
    IndexToString,
    StringIndexer,
)
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    count,
    equal_null,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    when,
)

from flawmill.functions.columns import evaluate_once, coalesce_array, struct_of
from flawmill.functions.cvss import valid_score
from flawmill.ml.training import FIRST_TEST_YEAR, Experiment, is_train, split_by_year
from flawmill.operators import affected, assessments
from flawmill.operators.documents import (
    ISSUER,
    filter_advisory_files,
    get_container_field,
    parse_published_documents,
)
from flawmill.operators.frames import (
    MaterialisedFrame,
    materialise_with_stats,
    with_struct_fields,
)
from flawmill.sources.tables import read_for_parsing
from flawmill.sources.warehouse import Workspace

# Feature hashing includes every word, however rare, while keeping the model size fixed.
N_FEATURES = 2**16
# Total smoothing pseudo-count per class, spread over all features. Add-one smoothing would dominate small classes.
PSEUDO_WORDS = 32
# Training document frequency at which a word gets half weight. Rarer words, such as product names, are mostly noise.
HALF_WEIGHT_DESCRIPTIONS = 5
# Fallback prediction when there is no training data.
MIDDLE_SCORE = 5.0


def predict_base_scores(
    files: DataFrame,
    workspace: Workspace,
    first_test_year: int = FIRST_TEST_YEAR,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Predict each published advisory's base score from its description using ridge regression."""
    experiment = Experiment(workspace, "score")
    examples = _build_examples(
        files, evaluate_once(assessments.base_score(), valid_score), first_test_year
    )
    min_label = examples.totals["least"]
    max_label = examples.totals["greatest"]
    if min_label == max_label:
        scored = examples.rows.withColumn(
            "prediction", lit(MIDDLE_SCORE if min_label is None else min_label)
        )
    else:
        regression = LinearRegression(
            labelCol="known", regParam=0.02, standardization=False, solver="l-bfgs"
        )
        pipeline = Pipeline(stages=[_build_hashing_tf(n_features), regression])
        scored = experiment.fit_and_score(pipeline, _with_words(examples.rows))
    clipped_score = least(greatest("prediction", lit(0)), lit(10)).alias(
        "predicted_score"
    )
    predictions = scored.select(
        "file_path", "split", col("known").alias("known_score"), clipped_score
    )
    return experiment.evaluated(
        predictions,
        mean_absolute_error=F.abs(col("predicted_score") - col("known_score")),
    )


def predict_weakness_classes(
    files: DataFrame,
    workspace: Workspace,
    first_test_year: int = FIRST_TEST_YEAR,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Predict each published advisory's CWE class from its description using naive Bayes."""
    experiment = Experiment(workspace, "weakness")
    known_cwe = evaluate_once(
        affected.weakness()["cwe_number"], lambda number: when(number != "", number)
    )
    examples = _build_examples(files, known_cwe, first_test_year)
    if not examples.totals["n_train"]:
        scored = examples.rows.withColumn("predicted_cwe", lit(None).cast("string"))
    else:
        tokenized = _with_words(examples.rows)
        label_indexer = StringIndexer(
            inputCol="known", outputCol="label", handleInvalid="keep"
        ).fit(tokenized.filter(is_train()))
        label_decoder = IndexToString(
            inputCol="prediction",
            outputCol="predicted_cwe",
            labels=label_indexer.labels,
        )
        feature_stages = _build_weighted_feature_stages(
            tokenized.filter(is_train()), n_features
        )
        pipeline = Pipeline(
            stages=[
                *feature_stages,
                NaiveBayes(smoothing=PSEUDO_WORDS / n_features),
                label_decoder,
            ]
        )
        scored = experiment.fit_and_score(pipeline, label_indexer.transform(tokenized))
    predictions = scored.select(
        "file_path", "split", col("known").alias("known_cwe"), "predicted_cwe"
    )
    return experiment.evaluated(
        predictions, accuracy=equal_null("predicted_cwe", "known_cwe").cast("int")
    )


def estimate_missing_scores(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Estimate CVSS base scores from descriptions to cover unscored advisories."""
    return predict_base_scores(
        read_for_parsing(spark, data_dir, "advisory_files"),
        workspace or Workspace.scratch(spark),
    )


def suggest_weakness_class(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Suggest CWE classes from descriptions to cover unclassified advisories."""
    return predict_weakness_classes(
        read_for_parsing(spark, data_dir, "advisory_files"),
        workspace or Workspace.scratch(spark),
    )


def _build_examples(
    files: DataFrame, known: Column, first_test_year: int
) -> MaterialisedFrame:
    """Return (file_path, split, known, description) for published advisories, with the training label count and range."""
    texts = coalesce_array(
        get_container_field(ISSUER, "descriptions", "array<struct<value: string>>")[
            "value"
        ]
    )
    fields = struct_of(known=known, description=lower(array_join(texts, " ")))
    split = split_by_year(col("year"), col("known"), first_test_year)
    train_label = when(is_train(), col("known"))
    advisories = with_struct_fields(
        parse_published_documents(filter_advisory_files(files)), fields
    )
    label_stats = {
        "n_train": count(train_label),
        "least": F.min(train_label),
        "greatest": F.max(train_label),
    }
    # Fix the row order so that floating-point rounding in the solver does not depend on input file order.
    examples = advisories.select(
        "file_path", split, "known", "description"
    ).repartition("file_path")
    return materialise_with_stats(
        examples.sortWithinPartitions("file_path"), **label_stats
    )


def _build_hashing_tf(n_features: int) -> HashingTF:
    return HashingTF(
        numFeatures=n_features, binary=True, inputCol="words", outputCol="features"
    )


def _build_weighted_feature_stages(
    train_df: DataFrame, n_features: int
) -> tuple[HashingTF, ElementwiseProduct]:
    hashing_tf = _build_hashing_tf(n_features).setOutputCol("hashed")
    doc_freq = (
        hashing_tf.transform(train_df)
        .select(Summarizer.sum(col("hashed")))
        .first()[0]
        .toArray()
    )
    weights = Vectors.dense(doc_freq**2 / (doc_freq**2 + HALF_WEIGHT_DESCRIPTIONS**2))
    return hashing_tf, ElementwiseProduct(
        scalingVec=weights, inputCol="hashed", outputCol="features"
    )


def _with_words(examples: DataFrame) -> DataFrame:
    words = regexp_extract_all("description", lit(r"[\p{L}\p{N}]+"), 0)
    return examples.withColumn("words", array_distinct(words))
