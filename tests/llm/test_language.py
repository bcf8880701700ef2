import zlib

import numpy as np
import pytest

from riskloom.llm.language import (
    LanguageModel,
    codewords,
    fit_language_model,
    filter_identified_languages,
)
from riskloom.llm.queries import document_languages, read_table
from riskloom.session import create_small_df
from tests.llm.corpora import documents, generate_text, with_extra_columns

SCHEMA = "doc_id bigint, text string, lang string"
# Synthetic languages with overlapping alphabets.
ALPHABETS = {
    f"l{i}": "abcdefghijklmnopqrstuvwxyzäö"[2 * i : 2 * i + 9] for i in range(9)
}


def make_samples(seeds):
    return [
        (seed, generate_text(seed, 30, letters=letters), lang)
        for seed in seeds
        for lang, letters in ALPHABETS.items()
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (None, None, "l0"),
        (1, "12 34", "digits"),
        (2, "unlabelled", None),
        (3, "unknown", "und"),
    ]
    return fit_language_model(
        create_small_df(spark, make_samples(range(40)) * 2 + invalid_rows, SCHEMA),
        sample_per_language=20,
    )


@pytest.mark.parametrize("languages", [4, 6, 9, 100])
def test_decode_corrects_bit_errors(languages):
    codebook = codewords(languages)
    min_distance = min(
        (a != b).sum() for i, a in enumerate(codebook) for b in codebook[:i]
    )
    assert min_distance >= 4
    margins = codebook * np.where(
        np.arange(codebook.shape[1]) < (min_distance - 1) // 2, -3.0, 3.0
    )
    scores = LanguageModel(
        tuple(map(str, range(languages))), codebook, np.empty(0), np.abs(codebook)
    ).decode(margins)
    assert scores.argmax(axis=1).tolist() == list(range(languages))


def test_decode_downweights_unreliable_bits():
    codebook = np.array([[1, 1], [-1, -1]])
    margins = np.array([[2.0, -3.0]])
    for reliability, expected_index in (([1.0, 1.0], 1), ([1.0, 0.5], 0)):
        model = LanguageModel(
            ("a", "b"), codebook, np.empty(0), np.array([reliability] * 2)
        )
        assert model.decode(margins).argmax() == expected_index


def test_predicts_language_of_unseen_texts(spark, model):
    assert model.languages == tuple(ALPHABETS)
    rows = (
        create_small_df(spark, make_samples(range(100, 120)), SCHEMA)
        .select("lang", model.predict("text"))
        .collect()
    )
    assert all(
        pred.language == lang and 0.5 < pred.score <= 1 and not pred.is_ambiguous
        for lang, pred in rows
    )


def test_prediction_uses_full_text_and_is_undetermined_without_letters(spark, model):
    mixed_text = f"{generate_text(1, 10_000, letters=ALPHABETS['l0'])} {generate_text(2, 90_000, letters=ALPHABETS['l7'])}"
    input_df = documents(spark, enumerate([mixed_text, None, "", "12 + 3 = 15 … ½"]))
    actual = [tuple(row[0]) for row in input_df.select(model.predict("text")).collect()]
    assert actual[0][0] == "l7" and actual[1:] == [("und", 0.0, False)] * 3


def test_filters_out_ambiguous_and_non_alphabetic_texts(spark, model):
    clean_text = generate_text(500, 20, letters=ALPHABETS["l3"])
    rows = [
        (1, clean_text),
        (1, clean_text),
        (None, clean_text),
        (2, "漢"),
        (3, None),
        (4, "404"),
    ]
    input_df = with_extra_columns(documents(spark, rows), "language", "score")
    filtered_df = filter_identified_languages(input_df, model)
    assert (
        filtered_df.columns == input_df.columns
        and [row[:2] for row in filtered_df.collect()] == rows[:3]
    )


@pytest.mark.parametrize(
    ("training", "expected"), [([], "und"), ([(1, "some words", "only")], "only")]
)
def test_handles_zero_or_one_training_language(spark, training, expected):
    trivial_model = fit_language_model(create_small_df(spark, training, SCHEMA))
    input_df = documents(spark, [(1, "text"), (2, "1")])
    assert [
        row[0].language
        for row in input_df.select(trivial_model.predict("text")).collect()
    ] == [expected, "und"]
    assert [
        row.doc_id
        for row in filter_identified_languages(input_df, trivial_model).collect()
    ] == [1]
    assert (
        filter_identified_languages(documents(spark, []), trivial_model).collect() == []
    )


def test_held_out_accuracy_meets_threshold(spark, medium_dir):
    rows = (
        document_languages(spark, medium_dir)
        .join(read_table(spark, medium_dir, "documents"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.98
