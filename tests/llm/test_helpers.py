"""Test the tokenization, tiling, sampling and deduplication helpers."""

import itertools
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import create_df, split_words
from tests.support import collect_rows, settings
from touchline.llm.frames import bounded_sample, deduplicate_documents
from touchline.llm.tiles import TILE_KEY, compare_in_tiles, assign_tiles
from touchline.llm.words import Texts


@hypothesis_settings(deadline=None)
@given(st.lists(st.none() | st.text("ab\0é \n\t", max_size=60), max_size=5))
def test_ngram_hashes_match_iff_ngrams_are_equal(texts):
    words = Texts.of(pa.array(texts, pa.string())).words()
    tokens = [word.decode() for word in words.spelled(0, len(words.starts))]
    assert tokens == [word for text in texts for word in split_words(text)]
    starts = words.window_starts(2)
    ngrams = [tuple(tokens[start : start + 2]) for start in starts]
    hashes = words.run_hashes(starts, 2)
    assert (
        len(set(ngrams))
        == len(set(hashes))
        == len(set(zip(ngrams, hashes, strict=True)))
    )


def test_tiles_are_bounded_and_compare_each_unresolved_pair_once(spark):
    members = [(1, n, n >= 30) for n in range(200)] + [
        (2, 0, False),
        (2, 1, False),
        (3, 7, False),
    ]
    tiles_df = assign_tiles(
        create_df(spark, members, "bucket long, node long, settled boolean"), 10
    )
    assert tiles_df.groupBy(*TILE_KEY).count().agg(F.max("count")).first()[0] < 40

    def emit_pairs(batch, pairs):
        bucket = batch["bucket"].to_numpy()
        node = batch["node"].to_numpy()
        for left, right in pairs:
            yield bucket[left], *np.sort([node[left], node[right]], axis=0)

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        compared_pairs = collect_rows(
            compare_in_tiles(tiles_df, emit_pairs, "bucket long, a long, b long")
        )
    assert Counter(compared_pairs) == Counter(
        (a[0], a[1], b[1])
        for a, b in itertools.combinations(members, 2)
        if a[0] == b[0] and not (a[2] and b[2])
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    sample_a, sample_b = (
        bounded_sample(spark.range(0, 9_000, 1, n), 50, F.col("id")) for n in (1, 5)
    )
    assert collect_rows(sample_a) == collect_rows(sample_b) and sample_a.count() == 50


def test_deduplicates_documents_by_id_and_text(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (2, "a"),
        (None, None),
        (None, None),
        (None, "a"),
    ]
    deduplicated_df = deduplicate_documents(create_df(spark, rows), "doc_id", "text")
    assert Counter(collect_rows(deduplicated_df)) == Counter(set(rows))
