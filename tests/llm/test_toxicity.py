import random
from itertools import product

import numpy as np
import pytest

from loanreach.llm.arrays import RaggedArray, sizes_to_offsets
from loanreach.llm.chain_crf import forward_backward
from loanreach.llm.toxicity import SPANS, fit_tagger, mark_spans, tag_toxicity
from loanreach.sources.scratch import literal_table
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_prose,
)

# Synthetic placeholders for toxic words.
INSULTS = ["zorx", "quäxit", "wrygz", "xyvvy"]


def generate_toxic_text(seed: int) -> str:
    rng = random.Random(seed)
    words = generate_prose(seed, 60).split(" ")
    for _ in range(rng.randint(1, 4)):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def tagger(spark):
    rows = [
        (
            i,
            generate_toxic_text(i) if i % 6 == 0 else generate_prose(i, 60),
            int(i % 6 == 0),
        )
        for i in range(360)
    ]
    # Duplicates of a toxic document must not cause its rare, benign word to be learned as toxic.
    rows += [
        (1000 + i, generate_toxic_text(0) + " Harmless words.", 1) for i in range(30)
    ]
    rows += [
        (2000, None, 1),
        (2001, generate_prose(1), None),
        (None, generate_prose(2), 1),
        (2002, generate_prose(3), 7),
    ]
    labels_df = literal_table(
        spark, [(i, label) for i, _, label in rows] * 2, "doc_id long, label int"
    )
    return fit_tagger(
        mark_spans(make_documents_df(spark, [row[:2] for row in rows]), labels_df)
    )


@pytest.mark.parametrize("coupling", [-2.0, 0.0, 3.0])
def test_forward_backward_matches_brute_force(coupling):
    rows = [
        np.random.default_rng(size).normal(0, 3, size) for size in (3, 0, 1, 8, 2, 7)
    ]
    actual = forward_backward(
        RaggedArray(np.concatenate(rows), sizes_to_offsets([len(row) for row in rows])),
        coupling,
    )
    marginals = []
    expected_pairs = 0
    log_partition = 0
    for scores in rows:
        tag_sequences = np.array(list(product([0, 1], repeat=len(scores))))
        n_pairs = (tag_sequences[:, 1:] * tag_sequences[:, :-1]).sum(axis=1)
        weights = np.exp(tag_sequences @ scores + coupling * n_pairs)
        marginals.extend(weights @ tag_sequences / weights.sum())
        expected_pairs = expected_pairs + weights @ n_pairs / weights.sum()
        log_partition = log_partition + np.log(weights.sum())
    assert actual.tagged == pytest.approx(marginals)
    assert (actual.tagged_pairs, actual.log_partition) == pytest.approx(
        (expected_pairs, log_partition)
    )


def test_classifies_unseen_documents(spark, tagger):
    rows = [
        (
            i,
            (
                generate_toxic_text(i)
                if i % 2
                else generate_prose(i, 60) + " Harmless words."
            ),
        )
        for i in range(5000, 5100)
    ]
    tagged = tag_toxicity(make_documents_df(spark, rows), tagger).collect()
    assert {row.doc_id for row in tagged if row.score >= 0.5} == set(
        range(5001, 5100, 2)
    )


def test_spans_are_character_offsets_into_full_text(spark, tagger):
    texts = ["İé \U0001f9a9 “QUÄXIT”, baba zorx-wrygz! Zorxes", LONG_TEXT + " xyvvy"]
    tagged = sorted(
        tag_toxicity(make_documents_df(spark, enumerate(texts)), tagger).collect()
    )
    span_texts = [
        [texts[row.doc_id][span.start : span.end] for span in row.spans]
        for row in tagged
    ]
    assert span_texts == [["QUÄXIT", "zorx-wrygz"], ["xyvvy"]]


def test_edge_case_rows_are_not_flagged_as_toxic(spark, tagger):
    tagged = tag_toxicity(make_documents_df(spark, EDGE_CASE_ROWS), tagger).collect()
    assert len(tagged) == len(EDGE_CASE_ROWS)
    assert all(0 <= row.score < 0.01 and row.spans == [] for row in tagged)
    assert {row.score for row in tagged if row.doc_id in (9001, 9002, 9003)} == {0}


def test_learns_toxic_phrases_from_span_labels_without_flagging_individual_words(spark):
    rows = [
        (
            f"rotten egg {generate_prose(i, 8)} rotten {generate_prose(-i, 8)} egg {generate_prose(i + 500, 8)}",
            [(0, 10)],
        )
        for i in range(200)
    ]
    train_df = literal_table(
        spark,
        [*rows, (None, None), ("egg", [None, (2, 1)])],
        f"text string, spans {SPANS}",
    )
    texts = ["a rotten egg here", "a rotten plank and an egg here"]
    tagged = sorted(
        tag_toxicity(
            make_documents_df(spark, enumerate(texts)), fit_tagger(train_df)
        ).collect()
    )
    assert [[tuple(span) for span in row.spans] for row in tagged] == [[(2, 12)], []]
