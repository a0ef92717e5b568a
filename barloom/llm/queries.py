"""Full-table queries that take ``(spark, data_dir)`` and run the corpus operators with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.llm.band_fit import fit_bands
from barloom.llm.compression_classifier import fit_compression_classifier
from barloom.llm.decontamination import find_leaks
from barloom.llm.encoders import load_encoder
from barloom.llm.language_id import fit_language_profiles, identify_languages
from barloom.llm.language_model import fit_language_model, score_texts
from barloom.llm.mixing import MixConfig, cycling_weights, plan_mix, expand_plan_to_rows
from barloom.llm.quality_rules import judge_quality
from barloom.llm.sharding import assign_shards
from barloom.llm.simhash import find_near_duplicates
from barloom.llm.token_counts import count_tokens

SOURCE_MIX = MixConfig(cycling_weights([1, 2, 3]), share=1.0, max_repeats=3)
NUM_SHARDS = 8
GOOD_QUALITY_SCORE = 0.3
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4_096


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_held_out(n_folds: int, fold: int) -> Column:
    """Return a boolean column flagging documents in the fold held out from training."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds == fold
    ).alias("held_out")


def _get_tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"Pass the folder that holds {filename}, or set TOKENIZER_DIR")
    return os.path.join(tokenizer_dir, filename)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts, compression metrics and verdict, using bands fitted to the corpus."""
    docs = _read_texts(spark, data_dir)
    return judge_quality(docs, fit_bands(docs)).drop("text")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document, with the matching items, their positions and similarity."""
    leaks = find_leaks(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return leaks.selectExpr(
        "doc_id", "size(leaks) > 0 AS contaminated", "size(leaks) AS n_items", "leaks"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to a corpus-sized mix, with source weights cycling 1, 2, 3."""
    plan = expand_plan_to_rows(
        plan_mix(read_table(spark, data_dir, "documents"), SOURCE_MIX)
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and its connected component of near-duplicates."""
    hex_fingerprint = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return find_near_duplicates(_read_texts(spark, data_dir)).withColumn(
        "fingerprint", hex_fingerprint
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality, holding out a fifth of the labels from training."""
    docs = _read_texts(spark, data_dir)
    held_out = _is_held_out(5, 0)
    classifier = fit_compression_classifier(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    predicted = (F.col("score") >= GOOD_QUALITY_SCORE).cast("int").alias("predicted")
    return classifier.score(docs).select(
        "doc_id", held_out, "score", predicted, "margin"
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot and text checksum.

    Shards are balanced by bytes, so the assignment after adding a shard is unknown and ``grown_shard`` is null.
    """
    docs = _read_texts(spark, data_dir).withColumn(
        "text_crc32", F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    sharded_docs = assign_shards(docs, NUM_SHARDS)
    return sharded_docs.select(
        "doc_id",
        "size",
        "text_crc32",
        strategy,
        "shard",
        "slot",
        grown_shard,
        "group_no",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    held_out = _is_held_out(4, 2)
    profiles = fit_language_profiles(
        read_table(spark, data_dir, "documents").where(~held_out)
    )
    return identify_languages(_read_texts(spark, data_dir), profiles).select(
        "doc_id", held_out, "lang_pred", "score"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability and perplexity, holding out a seventh of the documents from training."""
    docs = _read_texts(spark, data_dir)
    held_out = _is_held_out(7, 2)
    model = fit_language_model(docs.where(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        F.pow(10, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window.

    The tokenizer is loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    counts = count_tokens(
        _read_texts(spark, data_dir),
        load_encoder(_get_tokenizer_path(tokenizer_dir, TOKENIZER_FILE)),
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )
