"""Five-stage pipeline that turns raw documents into training shards.

Each stage takes a Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve the input columns. Nulls, duplicate rows and extra columns
are handled as documented by the stage's operator in :mod:`touchline.llm`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.decontamination import remove_contamination
from touchline.llm.frames import unique_column_name
from touchline.llm.language import keep_identified, train_language_filters
from touchline.llm.minhash import drop_near_duplicates
from touchline.llm.mixing import mix_sources, cyclic_source_weights
from touchline.llm.queries import SHARDS, SOURCE_WEIGHTS, read_table
from touchline.llm.sharding import shard_documents
from touchline.scratch import new_scratch_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in ``lang``."""
    return keep_identified(docs, train_language_filters(docs))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest ID per group."""
    return drop_near_duplicates(docs)


def cut_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that overlap ``benchmark`` and drop mostly contaminated documents.

    ``n_chars`` is reduced by the number of characters removed.
    """
    original_length_col = unique_column_name(docs, "characters")
    with_length_df = docs.withColumn(original_length_col, F.length("text"))
    cleaned_df = remove_contamination(
        with_length_df, read_table(spark, sf_dir, "benchmark")
    )
    removed_chars = F.coalesce(F.col(original_length_col) - F.length("text"), F.lit(0))
    return cleaned_df.withColumn("n_chars", F.col("n_chars") - removed_chars).drop(
        original_length_col
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to match the source weights, emitting zero to three copies of each document."""
    return mix_sources(docs, cyclic_source_weights(docs, SOURCE_WEIGHTS))


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row, including duplicates, a ``shard`` and a ``slot`` within that shard."""
    return shard_documents(docs, SHARDS)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_near_copies),
    ("decontamination", cut_test_items),
    ("mixing", mix_to_weights),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output to the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
