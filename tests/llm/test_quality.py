import random
import re
from collections import Counter

import numpy as np
import pytest

from loanreach.llm.quality_ranker import (
    classify_quality,
    drop_low_quality,
    fit_ranker_from_labels,
    fit_ranker_from_preferences,
)
from loanreach.llm.quality_rules import (
    drop_by_rules,
    fit_label_model,
    apply_quality_rules,
)
from loanreach.llm.text_measures import measure_texts
from loanreach.llm.training import sample_labels
from loanreach.sources.scratch import literal_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_low_quality_text,
    generate_prose,
)
from tests.support import assert_same_rows, executed_plan, collect_sorted_rows


def generate_mixed_quality_docs(first_id: int, n_docs: int) -> list[tuple]:
    """Generate document rows in which every fifth text is low quality."""
    return [
        (
            i,
            (
                generate_low_quality_text(i // 5)
                if i % 5 == 0
                else generate_prose(i, 60 + i % 90)
            ),
        )
        for i in range(first_id, first_id + n_docs)
    ]


def make_labels_df(spark, rows):
    return literal_table(spark, rows, "doc_id long, label int")


def get_rejected_ids(classified) -> set[int]:
    return {row.doc_id for row in classified.collect() if not row.kept}


@pytest.fixture(scope="module")
def ranker(spark):
    docs = make_documents_df(
        spark, generate_mixed_quality_docs(0, 400) + EDGE_CASE_ROWS
    )
    return fit_ranker_from_labels(
        docs, make_labels_df(spark, [(i, min(i % 5, 1)) for i in range(400)])
    )


def test_ranker_rejects_unseen_low_quality_docs_and_keeps_clean_corpus(spark, ranker):
    rows = generate_mixed_quality_docs(1000, 200)
    assert get_rejected_ids(
        classify_quality(make_documents_df(spark, rows), ranker)
    ) == set(range(1000, 1200, 5))
    assert not get_rejected_ids(
        classify_quality(
            make_documents_df(spark, [row for row in rows if row[0] % 5]), ranker
        )
    )


def test_preference_ranker_rejects_by_exact_quantile(spark):
    def generate_noisy_text(seed: int, n_symbols: int) -> str:
        return generate_prose(seed).replace(" ", "# ", n_symbols)

    pairs = [
        (generate_noisy_text(i, i % 50), generate_noisy_text(-i, i % 50 + 20))
        for i in range(150)
    ] + [(None, None)] * 2
    ranker = fit_ranker_from_preferences(
        literal_table(spark, pairs, "preferred string, other string")
    )
    docs = make_documents_df(
        spark,
        [(n, generate_noisy_text(999, 10 * n)) for n in range(9)]
        + [(9, generate_noisy_text(999, 60))],
    )
    # Documents 6 and 9 have the same score, so they are kept or rejected together.
    for drop_fraction, expected in {
        0.2: {7, 8},
        0.3: {7, 8},
        0.4: {6, 7, 8, 9},
        1.0: set(range(10)),
    }.items():
        assert (
            get_rejected_ids(classify_quality(docs, ranker, drop_fraction)) == expected
        )


def test_ranker_scores_edge_case_rows_and_filters_by_prediction(spark, ranker):
    docs = make_documents_df(
        spark,
        [
            *EDGE_CASE_ROWS,
            (None, generate_low_quality_text(1)),
            (9007, generate_low_quality_text(2)),
            *generate_mixed_quality_docs(1, 4),
        ],
    )
    scored = classify_quality(docs, ranker).collect()
    assert len(scored) == docs.count() and all(0 <= row.score <= 1 for row in scored)
    assert len({row.score for row in scored if row.doc_id in (9001, 9002)}) == 1
    filtered = drop_low_quality(docs, ranker)
    assert filtered.dtypes == docs.dtypes and not {
        generate_low_quality_text(1),
        generate_low_quality_text(2),
    } & {row.text for row in filtered.collect()}
    assert_same_rows(
        filtered.select("doc_id"), [(row.doc_id,) for row in scored if row.kept]
    )


def test_label_sample_is_bounded_and_skips_invalid_labels(spark):
    docs = make_documents_df(spark, [(i, "") for i in range(20)])
    labels = make_labels_df(
        spark,
        [
            (1, 0),
            (1, 0),
            (2, 0),
            (2, 1),
            (3, None),
            (4, 2),
            (None, 1),
            (99, 1),
            (5, 1),
            (6, 1),
        ],
    )
    assert collect_sorted_rows(sample_labels(docs, labels, 10)) == [
        (1, 0),
        (5, 1),
        (6, 1),
    ]
    assert sample_labels(docs, labels, 2).count() == 2


def basic_counts(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0d]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_brute_force_without_python_udfs_or_shuffle(spark):
    rng = random.Random(0)
    parts = [
        "a ",
        "a ",
        "A ",
        "b ",
        "ab",
        "\n",
        "\r\n",
        " ",
        "\v",
        "#|",
        "\U0001f9a9",
        "\xa0",
        "\x85",
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *((i, "".join(rng.choices(parts, k=i % 60))) for i in range(600)),
    ]
    metrics = measure_texts(make_documents_df(spark, rows))
    counts = metrics.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert_same_rows(counts, [(row[0], *basic_counts(row[1] or "")) for row in rows])
    assert not re.search("Python|Arrow|Exchange", executed_plan(metrics))


def test_label_model_recovers_accuracies_without_labels(spark):
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6])
    ground_truth = np.where(rng.random((20_000, 1)) < 0.7, 1, -1)
    votes = np.where(
        rng.random((20_000, 4)) < accuracies, ground_truth, -ground_truth
    ) * (rng.random((20_000, 4)) < 0.8)
    rows = [(tuple(row),) for row in votes.tolist()]
    model = fit_label_model(
        literal_table(spark, rows, "votes struct<a: int, b: int, c: int, d: int>")
    )
    assert list(model.accuracies.values()) == pytest.approx(accuracies, abs=0.06)
    assert sorted(model.accuracies, key=model.accuracies.get) == ["d", "c", "b", "a"]


def test_rules_reject_low_quality_and_short_texts_but_tolerate_one_negative_vote(spark):
    noisy_text = generate_prose(1, 200).replace(" ", "% ", 25)
    rows = [
        *generate_mixed_quality_docs(0, 200),
        *EDGE_CASE_ROWS,
        (500, noisy_text),
        (501, generate_prose(2, 49)),
        (502, generate_prose(2, 50)),
        (None, generate_low_quality_text(0)),
    ]
    docs = make_documents_df(spark, rows)
    classified = apply_quality_rules(docs)
    assert get_rejected_ids(classified) == {
        *range(0, 200, 5),
        *range(9001, 9006),
        501,
        None,
    }
    assert classified.where("doc_id = 500").first().votes.symbols == -1
    filtered = drop_by_rules(docs)
    assert filtered.dtypes == docs.dtypes
    assert_same_rows(
        filtered.select("doc_id"),
        collect_sorted_rows(classified.where("kept").select("doc_id")),
    )
