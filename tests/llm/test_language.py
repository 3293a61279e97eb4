"""Test language identification filters on synthetic languages."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm import corpus
from tests.support import collect_rows
from touchline.llm.language import (
    identify_language,
    keep_identified,
    train_language_filters,
)

LABELLED_DDL = "text string, lang string"

# Use more languages than fit in a one-byte bitmask.
LANGUAGES = [f"l{i}" for i in range(11)]


def generate_text(language, rng, num_words):
    syllable_rng = random.Random(language)
    syllables = [
        "".join(syllable_rng.choices("abcdefghijklmnopqrsßéжя", k=3)) for _ in range(15)
    ]
    return " ".join("".join(rng.choices(syllables, k=2)) for _ in range(num_words))


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(12)
    rows = [(generate_text(language, rng, 60), language) for language in LANGUAGES * 20]
    rows += [
        (generate_text("l0", rng, 60), "l1"),
        (None, "l0"),
        ("unlabelled", None),
        rows[0],
    ]
    return corpus.create_df(spark, rows, LABELLED_DDL)


@pytest.fixture(scope="module")
def filters(training):
    return train_language_filters(training)


def test_identifies_language_of_held_out_texts(spark, filters):
    rng = random.Random(13)
    rows = [
        (generate_text(language, rng, 3).title() + "!", language)
        for language in LANGUAGES * 10
    ]
    predictions = identify_language(
        corpus.create_df(spark, rows, LABELLED_DDL), filters
    ).collect()
    assert all(
        row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in predictions
    )


def test_scores_correct_for_false_positives_in_undersized_filters(training):
    small_filters = train_language_filters(training, max_bytes=4_096)
    assert (
        small_filters.planes.nbytes <= 4_096
        and small_filters.false_positive_rates.min() > 0.2
    )
    rng = random.Random(14)
    unknown_text = "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(9_000))
    scores = small_filters.shares(
        pa.array([unknown_text, generate_text("l9", rng, 99)])
    )
    assert scores[0].max() < 0.05
    assert small_filters.languages[scores[1].argmax()] == "l9" and scores[1].max() > 0.9


def test_rejects_texts_without_letters_or_in_unknown_script(spark, filters):
    known_text = generate_text("l3", random.Random(15), 20_000)
    rows = [
        (1, known_text),
        (1, known_text),
        (None, known_text),
        (2, None),
        (3, ""),
        (4, "12 €?"),
        (5, "中文" * 9),
    ]
    docs = corpus.with_conflicting_columns(corpus.create_df(spark, rows))
    predictions_df = identify_language(docs, filters)
    undetermined_df = predictions_df.where("lang_pred = 'und'").select(
        "doc_id", "score"
    )
    assert sorted(collect_rows(undetermined_df)) == [(2, 0), (3, 0), (4, 0)]
    identified_df = keep_identified(docs, filters)
    assert Counter(collect_rows(identified_df.select("doc_id", "text"))) == Counter(
        rows[:3]
    )
    corpus.assert_extra_columns_preserved(predictions_df, ["score"])
    corpus.assert_extra_columns_preserved(identified_df)


def test_without_labels_predicts_undetermined_and_keeps_texts_with_letters(spark):
    docs = corpus.create_df(spark, [("words", None), ("1", None)], LABELLED_DDL)
    filters = train_language_filters(docs)
    assert collect_rows(
        identify_language(docs, filters).select("lang_pred").distinct()
    ) == [("und",)]
    assert collect_rows(keep_identified(docs, filters)) == [("words", None)]
