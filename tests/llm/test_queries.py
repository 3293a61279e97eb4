"""Tests for the corpus reports and pipeline on sample tables, edge-case rows and empty tables."""

import hashlib
import zlib
from collections import Counter
from itertools import cycle

import pytest

import corpus_pipeline
from tests.llm import (
    corpus,
    test_decontamination,
    test_lines,
    test_minhash,
    test_mixing,
    test_passages,
    test_pii,
)
from tests.support import collect_rows
from touchline.llm import queries
from touchline.llm.decontamination import OverlapLimits, find_contamination
from touchline.llm.pii_patterns import PATTERN_KINDS

REPORTS = [
    queries.benchmark_overlap,
    queries.source_mix,
    queries.near_duplicate_documents,
    queries.personal_data,
    queries.balanced_shards,
    queries.repeated_passages,
    queries.document_languages,
    queries.document_quality,
    queries.near_duplicate_embeddings,
    queries.similar_lines,
]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(sample_root):
    return f"{sample_root}/sf0.001"


@pytest.fixture(scope="module")
def texts(spark, folder):
    return dict(
        collect_rows(
            queries.read_table(spark, folder, "documents").select("doc_id", "text")
        )
    )


@pytest.fixture(scope="module")
def no_rows(spark, folder, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("no_rows")
    for name in ("documents", "benchmark", "labels", "embeddings"):
        queries.read_table(spark, folder, name).limit(0).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


def test_benchmark_overlap(spark, folder, texts):
    items = collect_rows(queries.read_table(spark, folder, "benchmark"))
    report = queries.benchmark_overlap(spark, folder).collect()
    assert len(report) == len(texts) and any(row.contaminated for row in report)
    for row in report:
        num_words, num_hits, matches = test_decontamination.brute_force(
            texts[row.doc_id], items, OverlapLimits()
        )
        assert row[1:6] == (
            num_words,
            num_hits,
            len(matches),
            sha256(",".join(matches)),
            num_hits > 0,
        )


def test_near_duplicate_documents(spark, folder, texts):
    report = queries.near_duplicate_documents(spark, folder)
    assert sorted(collect_rows(report)) == test_minhash.brute_force(texts.items())


def test_repeated_passages(spark, folder, texts):
    expected = test_passages.brute_force(texts.items(), 20)
    digests = [
        (*counts, sha256(" ".join(retained_words)))
        for *counts, retained_words in expected
    ]
    assert sorted(collect_rows(queries.repeated_passages(spark, folder))) == digests


def test_similar_lines(spark, folder, texts):
    report = queries.similar_lines(spark, folder).select(
        "doc_id", "text", "n_lines", "n_removed"
    )
    assert sorted(collect_rows(report)) == list(
        test_lines.brute_force(texts.items(), 75)
    )


def test_source_mix(spark, folder, texts):
    docs = queries.read_table(spark, folder, "documents")
    report = queries.source_mix(spark, folder).join(docs, "doc_id").collect()
    word_counts = {
        doc_id: len(corpus.split_words(text)) for doc_id, text in texts.items()
    }
    assert sorted((row.doc_id, row.size) for row in report) == sorted(
        word_counts.items()
    )
    source_sizes, sampled_sizes = Counter(), Counter()
    for row in report:
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    targets = test_mixing.compute_exact_targets(
        source_sizes, dict(zip(sorted(source_sizes), cycle([5, 2, 1])))
    )
    for row in report:
        assert row.target == pytest.approx(float(targets[row.source]))
        assert (
            abs(sampled_sizes[row.source] - row.target) <= max(word_counts.values()) / 2
        )
        assert row.taken <= 3 * row.size


def test_personal_data(spark, folder, texts):
    report = queries.personal_data(spark, folder).collect()
    assert len(report) == len(texts) and any(row.spans for row in report)
    for row in report:
        spans = list(test_pii.find_expected_spans(texts[row.doc_id]))
        formatted_spans, counts = [":".join(map(str, s)) for s in spans], Counter(
            s[0] for s in spans
        )
        assert row[1:6] == (
            *(counts[kind] for kind in PATTERN_KINDS),
            sha256(",".join(formatted_spans)),
        )
        assert set(formatted_spans) <= set(row.spans.split(","))


def test_balanced_shards(spark, folder, texts):
    report = queries.balanced_shards(spark, folder).collect()
    encoded = {doc_id: text.encode() for doc_id, text in texts.items()}
    expected = {
        (doc_id, len(data) + 1, zlib.crc32(data), "bytes")
        for doc_id, data in encoded.items()
    }
    assert {row[:4] for row in report} == expected
    assert {row.shard for row in report} == set(range(16))


@pytest.mark.parametrize(
    "report, table, right",
    [
        (queries.document_languages, "documents", "lang_pred = lang"),
        (queries.document_quality, "labels", "predicted = quality"),
    ],
)
def test_held_out_accuracy(spark, sample_root, report, table, right):
    folder = f"{sample_root}/sf0.01"
    predictions_df = report(spark, folder).join(
        queries.read_table(spark, folder, table), "doc_id"
    )
    assert (
        predictions_df.where("held_out").selectExpr(f"avg(int({right}))").first()[0]
        >= 0.95
    )


@pytest.mark.parametrize("report", [*REPORTS, corpus_pipeline.run])
def test_empty_tables_return_no_rows(spark, no_rows, report):
    assert report(spark, no_rows).collect() == []


def test_pipeline_removes_near_duplicates_and_benchmark_contamination(
    spark, folder, texts
):
    shards = corpus_pipeline.run(spark, folder)
    assert shards.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "shard",
        "slot",
    ]
    doc_counts = Counter(doc_id for (doc_id,) in collect_rows(shards.select("doc_id")))
    retained_ids = {
        doc_id
        for doc_id, *_, is_retained in test_minhash.brute_force(texts.items())
        if is_retained
    }
    assert (
        set(doc_counts) <= retained_ids
        and len(doc_counts) > len(retained_ids) / 2
        and max(doc_counts.values()) <= 3
    )
    contamination_df = find_contamination(
        shards, queries.read_table(spark, folder, "benchmark")
    )
    assert contamination_df.where("n_hit > 0 OR n_chars <> length(text)").count() == 0


def test_pipeline_handles_edge_case_rows_and_conflicting_columns(spark, tmp_path):
    rows = [
        (doc_id, text, "xx", None, None)
        for doc_id, text in enumerate(corpus.EDGE_CASE_TEXTS)
    ]
    rows += [rows[3], (None, "same word", None, None, 9), (None,) * 5]
    docs = corpus.with_conflicting_columns(
        corpus.create_df(spark, rows, corpus.DOCUMENTS_DDL)
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    benchmark_df = corpus.create_df(
        spark, [(None, None), (1, "same " * 12)], test_decontamination.ITEMS_DDL
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    shards = corpus_pipeline.run(spark, str(tmp_path))
    assert Counter(row.doc_id for row in shards.collect()) == Counter(
        [3, 5, 6, 8, None]
    )
    corpus.assert_extra_columns_preserved(shards, ["shard"])
