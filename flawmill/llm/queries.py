"""Corpus jobs. Each runs one operator with its production settings on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, regexp_replace, sha2, trim

from flawmill.llm.decontamination import find_contamination
from flawmill.llm.language_model import score_documents, train_language_model
from flawmill.llm.near_duplicates import classify_near_duplicates
from flawmill.llm.packing import tokenize_and_split, pack_pieces
from flawmill.llm.quality_classifier import fit_quality_model, score_quality
from flawmill.llm.repetition import evaluate_repetition
from flawmill.llm.sharding import assign_shards
from flawmill.llm.substring_dedup import deduplicate_passages
from flawmill.llm.tasks import text_column
from flawmill.llm.token_counts import count_prefix_tokens, prefix_token_count
from flawmill.llm.tokenizing import get_tokenizer_path
from flawmill.sources.tables import table_path

PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_ID = 1
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
N_SHARDS = 8
QUALITY_THRESHOLD = 0.7
# Number of folds for each model. One fold is held out from training.
LANGUAGE_MODEL_FOLDS, CLASSIFIER_FOLDS = 7, 4
_HELD_OUT_FOLD = 2


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``labels``, ``benchmark`` or ``pages`` table."""
    return spark.read.parquet(table_path(data_dir, table_name))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under recurrent and unigram models trained on 6/7 of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = _is_held_out(LANGUAGE_MODEL_FOLDS)
    model = train_language_model(docs.filter(~is_held_out))
    train_tokens = lit(model.n_tokens).cast("bigint").alias("train_tokens")
    scored_df = score_documents(docs, model).withColumn("held_out", is_held_out)
    return scored_df.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_packing_plan(read_corpus_table(spark, data_dir, "documents"))


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Tokenize, split and pack documents into sequences, replacing each piece's token IDs with a checksum."""
    pieces_df = tokenize_and_split(
        docs, get_tokenizer_path(PACKING_TOKENIZER), SEQUENCE_TOKENS, END_ID
    )
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids"),
        SEQUENCE_TOKENS,
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents that contain a benchmark item, with the matched item and the edit distance."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot. Balancing by bytes does not support adding a shard incrementally."""
    checksum = crc32(text_column().cast("binary"))
    sharded_df = assign_shards(
        read_corpus_table(spark, data_dir, "documents"), N_SHARDS, text_crc32=checksum
    )
    annotated_df = sharded_df.withColumns(
        {"law": lit("bytes"), "grown_shard": lit(None).cast("int")}
    )
    return annotated_df.select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, using a model trained on 3/4 of the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = _is_held_out(CLASSIFIER_FOLDS)
    labels = read_corpus_table(spark, data_dir, "labels").select(
        "doc_id", col("quality").alias("label")
    )
    model = fit_quality_model(docs.filter(~is_held_out), labels.filter(~is_held_out))
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is kept as the cluster's representative."""
    clusters_df = classify_near_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    )
    return clusters_df.withColumn("kept", col("doc_id").eqNullSafe(col("class_id")))


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the token limit."""
    counts_df = count_prefix_tokens(
        read_corpus_table(spark, data_dir, "documents"),
        get_tokenizer_path(COUNTING_TOKENIZER),
    )
    totals_df = counts_df.select(
        "doc_id", "n_bytes", prefix_token_count(col("prefix_tokens")).alias("n_tokens")
    )
    return totals_df.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def passage_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents; return per-document word counts and a hash of the remaining words."""
    deduplicated_df = deduplicate_passages(
        read_corpus_table(spark, data_dir, "documents")
    )
    normalised_text = trim(regexp_replace("text", r"[\x09-\x0D]\s*| \s+", " "))
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    return evaluate_repetition(read_corpus_table(spark, data_dir, "documents")).drop(
        "spans"
    )


def _is_held_out(n_folds: int) -> Column:
    """Return whether a row is in the held-out fold. Rows with a null ID are never held out."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        _HELD_OUT_FOLD
    )
