from itertools import combinations

import numpy as np
import pytest

from loanreach.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_languages,
    make_codewords,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    WORDS,
    make_documents_df,
    generate_prose,
    vocabulary,
)

# Synthetic languages that share some of their syllables.
LANGUAGES = {
    "aa": WORDS,
    "bb": vocabulary("ba ce sch ung ei tz ach ö ver"),
    "cc": vocabulary("lo mu eau oi ré que tion ç"),
    "dd": vocabulary("на по ре сти ко ва ли"),
}


@pytest.fixture(scope="module")
def model(spark):
    labels = ["aa"] * 300 + ["bb"] * 30 + ["cc"] * 30 + ["dd"] * 3
    rows = [
        (i, generate_prose(i, 40, LANGUAGES[lang]), lang)
        for i, lang in enumerate(labels)
    ]
    return fit_language_model(
        make_documents_df(spark, rows + EDGE_CASE_ROWS), max_rows=100
    )


@pytest.mark.parametrize(
    ("n_languages", "distance"), [(2, 1), (4, 4), (6, 16), (40, 17)]
)
def test_decoding_corrects_bit_errors_up_to_code_capacity(n_languages, distance):
    codewords = make_codewords(n_languages)
    assert min((a != b).sum() for a, b in combinations(codewords, 2)) >= distance
    model = LanguageModel(
        [], codewords, np.empty(0), np.full(codewords.shape, 1 / codewords.shape[1])
    )
    margins = (
        np.where(np.arange(codewords.shape[1]) < (distance - 1) // 2, -3.0, 3.0)
        * codewords
    )
    assert model.distances(margins).argmin(axis=1).tolist() == list(range(n_languages))


def test_classifies_unseen_texts_including_rare_language(spark, model):
    labels = list(LANGUAGES) * 10
    rows = [
        (i, generate_prose(5000 + i, 15, LANGUAGES[lang]).upper(), "zz")
        for i, lang in enumerate(labels)
    ]
    predictions = sorted(
        identify_languages(make_documents_df(spark, rows), model).collect()
    )
    assert [row.lang_pred for row in predictions] == labels and not any(
        row.ambiguous for row in predictions
    )


def test_uses_full_text_and_flags_even_language_mix_as_ambiguous(spark, model):
    mixed_rows = [
        (
            n,
            generate_prose(1, n, LANGUAGES["bb"])
            + " "
            + generate_prose(2, 200 - n, LANGUAGES["cc"]),
        )
        for n in range(0, 201, 2)
    ]
    predictions = {
        row.doc_id: row
        for row in identify_languages(
            make_documents_df(spark, mixed_rows), model
        ).collect()
    }
    assert (predictions[40].lang_pred, predictions[160].lang_pred) == ("cc", "bb")
    ambiguous = [row for row in predictions.values() if row.ambiguous]
    assert ambiguous and all(60 < row.doc_id < 140 for row in ambiguous)
    assert all({row.lang_pred, row.runner_up} == {"bb", "cc"} for row in ambiguous)


def test_handles_edge_case_rows(spark, model):
    predictions = identify_languages(
        make_documents_df(spark, EDGE_CASE_ROWS), model
    ).collect()
    assert len(predictions) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in predictions
    )
    undetermined = [tuple(row) for row in predictions if row.lang_pred == "und"]
    assert sorted(undetermined) == [
        (doc_id, "und", 0, None, True) for doc_id in range(9001, 9005)
    ]


@pytest.mark.parametrize(
    ("lang", "expected"),
    [("aa", ("aa", 1, None, False)), (None, ("und", 0, None, True))],
)
def test_model_trained_on_one_or_zero_languages(spark, lang, expected):
    docs = make_documents_df(spark, [(1, generate_prose(1), lang)])
    assert identify_languages(docs, fit_language_model(docs)).first()[1:] == expected
