"""Tests for quality scoring on synthetic prose and junk text."""

import random

import pytest

from tests.llm import corpus
from tests.support import collect_rows
from touchline.llm.quality import score_quality, train_quality_model

LABELS_DDL = "doc_id bigint, quality int"


def line(rng, is_good, num_words=20):
    words = [
        "".join(rng.choices("aeinorst", k=rng.randint(2, 8))) for _ in range(num_words)
    ]
    return " ".join(words) + "." if is_good else rng.choice([" | ", "### "]).join(words)


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on a corpus where half of the low-quality documents start with a good line."""
    rng = random.Random(16)
    layouts = [[1, 1, 1], [1], [1, 0, 0], [0, 0]] * 60
    texts = ["\n".join(line(rng, is_good) for is_good in layout) for layout in layouts]
    rows = [*enumerate(texts + corpus.EDGE_CASE_TEXTS), (0, texts[0]), (None, texts[1])]
    labels = [
        *enumerate(map(min, layouts)),
        (1, 0),
        (2, None),
        (None, 1),
        (240, 1),
        (999, 0),
    ]
    return train_quality_model(
        corpus.create_df(spark, rows), corpus.create_df(spark, labels, LABELS_DDL)
    )


def test_lines_are_scored_independently_and_weighted_by_length(spark, model):
    rng = random.Random(17)
    good_line = line(rng, True, 30)
    bad_line = line(rng, False, 10)
    rows = enumerate(
        [
            good_line,
            bad_line,
            f"{good_line}\n\n{bad_line}",
            "\n".join([good_line] * 3_000),
        ]
    )
    prose, junk, mixed, long_prose = sorted(
        score_quality(corpus.create_df(spark, rows), model).collect()
    )
    assert min(prose.score, long_prose.score) > 0.8 and junk.score < 0.2
    assert mixed.line_scores[0] > 0.8 and mixed.line_scores[1] < 0.2
    lengths = [len(text.replace(" ", "")) for text in (good_line, bad_line)]
    weighted_sum = sum(
        length * score for length, score in zip(lengths, mixed.line_scores, strict=True)
    )
    assert mixed.score == pytest.approx(weighted_sum / sum(lengths))


def test_handles_edge_case_texts_and_conflicting_columns(spark, model):
    docs = corpus.with_conflicting_columns(
        corpus.create_df(spark, enumerate(corpus.EDGE_CASE_TEXTS))
    )
    scored_df = score_quality(docs, model)
    scores = [
        score for _, score in sorted(collect_rows(scored_df.select("doc_id", "score")))
    ]
    assert scores[:3] == [0, 0, 0] and all(0 <= score <= 1 for score in scores)
    corpus.assert_extra_columns_preserved(scored_df, ["score"])


def test_model_trained_without_labels_returns_neutral_score(spark):
    docs = corpus.create_df(spark, [(1, "some\ntext")])
    model = train_quality_model(docs, corpus.create_df(spark, [], LABELS_DDL))
    assert score_quality(docs, model).first().score == pytest.approx(0.5)
