"""Turn raw documents into sharded training data: clean, deduplicate, decontaminate, mix and shard.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the previous stage's
full output. All but the last preserve the schema of ``documents``, including any extra columns. Every stage reads
texts without truncation and returns an empty table for empty input.

As a script, ``corpus_pipeline.py DATA_DIR SHARDS_DIR`` runs all stages and writes one directory per shard.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from barloom.llm.band_fit import fit_bands
from barloom.llm.decontamination import drop_contaminated
from barloom.llm.mixing import mix_sources
from barloom.llm.quality_rules import drop_low_quality
from barloom.llm.queries import NUM_SHARDS, SOURCE_MIX, read_table
from barloom.llm.sharding import assign_shards, write_shards
from barloom.llm.simhash import drop_near_duplicates
from barloom.session import build_session
from barloom.workspace import materialize_to_parquet


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, too short, incompressible, or more repetitive than is typical for this corpus.

    Only the text is evaluated, so duplicate rows get the same result.
    """
    return drop_low_quality(docs, fit_bands(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per group of exact or near duplicates: the smallest ID, nulls last. Blank texts form one group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table.

    Null and empty texts are kept. Only the text is evaluated, so duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including the null source, to its target weight. Copies keep their ID.

    Null and empty texts have zero weight and are sampled like any other, but a source with no words yields no rows.
    Duplicate rows are sampled independently.
    """
    return mix_sources(docs, SOURCE_MIX)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the ``size``, ``group_no``, ``shard`` and ``slot`` columns, replacing any existing ones with those names.

    Identical texts (null counts as empty) share a shard and are scattered within it. Duplicate rows each get a slot.
    """
    return assign_shards(docs, NUM_SHARDS, scatter=True)


STAGES = [
    ("quality_rules", clean),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir), name)
    return docs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into sharded training data."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("shards_dir", help="new folder for the shards")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session("corpus pipeline")
    write_shards(run(spark, args.data_dir), args.shards_dir)


if __name__ == "__main__":
    main()
