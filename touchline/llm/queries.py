"""Report queries for the corpus operators. Each takes a session and a folder of Parquet tables.

The folder holds ``documents`` (doc_id, text, lang, source, n_chars), ``benchmark`` (item_id,
text), ``labels`` (doc_id, quality) and ``embeddings`` (vec_id, embedding). Reports have one row
per document or vector, and digests in place of texts, so that two runs are cheap to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.decontamination import find_contamination
from touchline.llm.embeddings import near_duplicate_vectors
from touchline.llm.language import identify_language, train_language_filters
from touchline.llm.lines import remove_similar_lines
from touchline.llm.minhash import near_duplicate_groups
from touchline.llm.mixing import plan_mixture, cyclic_source_weights
from touchline.llm.passages import remove_repeated_passages
from touchline.llm.pii import find_pii, train_pii_tagger
from touchline.llm.pii_examples import generate_synthetic_examples
from touchline.llm.pii_patterns import PATTERN_KINDS
from touchline.llm.quality import score_quality, train_quality_model
from touchline.llm.sharding import assign_shards, stored_bytes
from touchline.llm.words import WHITESPACE

SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 16
MIN_QUALITY_SCORE = 0.3


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the file or directory ``<name>.parquet`` from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's 10-gram overlap with the benchmark: matched words and items."""
    matches = find_contamination(
        _read_documents(spark, folder), read_table(spark, folder, "benchmark")
    )
    return matches.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "longest_match",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words each document contributes to a mixture the size of the corpus."""
    docs = read_table(spark, folder, "documents")
    plan = plan_mixture(docs, cyclic_source_weights(docs, SOURCE_WEIGHTS))
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's near-duplicate group and whether deduplication keeps it."""
    return near_duplicate_groups(_read_documents(spark, folder))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's PII: counts and a digest of the pattern matches, and all spans."""
    docs = _read_documents(spark, folder)
    pattern_matches = F.filter("pii", lambda span: span["by_pattern"])

    def count_matches(kind: str) -> Column:
        return F.size(
            F.filter(pattern_matches, lambda span: span["kind"] == kind)
        ).cast("bigint")

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return find_pii(docs, train_pii_tagger(generate_synthetic_examples(docs))).select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS),
        F.sha2(format_spans(pattern_matches), 256).alias("base_sha256"),
        format_spans(F.col("pii")).alias("spans"),
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Build a manifest of 16 shards balanced by byte size, with a checksum of each text.

    Shard boundaries move when a shard is added, so ``grown_shard`` is always null.
    """
    text = F.col("text")
    manifest = _read_documents(spark, folder).select(
        "doc_id",
        stored_bytes(text).alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        F.xxhash64(text).alias("text_hash"),
    )
    sharded = assign_shards(
        manifest, SHARDS, F.col("size"), F.col("text_hash"), F.col("doc_id")
    )
    return sharded.drop("text_hash").withColumn("grown_shard", F.lit(None).cast("int"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words per document repeat an earlier 20-gram, and a digest of the rest."""
    normalized = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), f"[{WHITESPACE}]+", " ")
    )
    return remove_repeated_passages(_read_documents(spark, folder)).select(
        "doc_id", "n_words", "n_removed", F.sha2(normalized, 256).alias("kept_sha256")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(4, 2)
    scored = identify_language(
        _read_documents(spark, folder), train_language_filters(docs.where(~held_out))
    )
    return scored.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the labels from training."""
    docs = _read_documents(spark, folder)
    held_out = _in_fold(5, 0)
    model = train_quality_model(
        docs, read_table(spark, folder, "labels").where(~held_out)
    )
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    scored = score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Report each vector's neighbour count, its group and whether deduplication keeps it."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def similar_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, and report each cleaned text and its line counts."""
    cleaned = remove_similar_lines(_read_documents(spark, folder))
    return cleaned.select("doc_id", "n_lines", "n_removed", "text")


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def _in_fold(num_folds: int, fold: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold``. A null id belongs to no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)
