import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanreach.llm.arrays import RaggedArray, mix64, sizes_to_offsets
from loanreach.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from loanreach.llm.partenum import PartEnum
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_prose,
)
from tests.support import assert_same_rows, collect_sorted_rows


def shingles(text: str | None, width: int) -> frozenset:
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, min(len(words), 1)))
    )


def meets_jaccard_threshold(a: frozenset, b: frozenset, threshold: str) -> bool:
    return bool(a) and len(a & b) >= Fraction(threshold) * (
        len(a) + len(b) - len(a & b)
    )


def brute_force_groups(rows: list, width: int, threshold: str) -> list[tuple]:
    doc_shingles = {(row[0], shingles(row[1], width)) for row in rows}
    component = {doc_id: doc_id for doc_id, _ in doc_shingles}
    for (a, shingles_a), (b, shingles_b) in combinations(
        [pair for pair in doc_shingles if pair[0] is not None], 2
    ):
        if component[a] != component[b] and meets_jaccard_threshold(
            shingles_a, shingles_b, threshold
        ):
            low, high = sorted([component[a], component[b]])
            component = {
                doc_id: low if group == high else group
                for doc_id, group in component.items()
            }
    return [
        (doc_id, len(shingle_set), component[doc_id])
        for doc_id, shingle_set in doc_shingles
    ]


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def generate_near_duplicates() -> list[tuple]:
    """Generate copies near the threshold, a transitive chain, prefixes, a shared passage, and one large cluster."""
    words = generate_prose(1, 400).split()
    texts = [
        apply_random_edits(
            generate_prose(10 + seed // 6, 40 + seed // 6 * 30), seed % 6, seed
        )
        for seed in range(60)
    ]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 200, 7)]
    texts += [" ".join(words[300 : 300 + size]) for size in range(1, 45)]
    texts += [
        generate_prose(2, 60) + " " + generate_prose(100 + size, size)
        for size in range(1, 30)
    ]
    texts += [
        apply_random_edits(generate_prose(3, 110), 1 + seed % 3, seed)
        for seed in range(90)
    ]
    texts += [
        generate_prose(4).upper(),
        generate_prose(4),
        generate_prose(4).replace(" ", "\t"),
        "É b",
        "é b",
        "é B",
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


@settings(max_examples=300, deadline=None)
@given(
    st.sampled_from([0.5, 0.8, 0.85, 0.95]),
    st.integers(1, 700),
    st.randoms(use_true_random=True),
)
def test_similar_sets_share_more_signatures_than_either_can_drop(
    threshold, n_common, rng
):
    scheme = PartEnum(threshold)
    n_different = int(n_common / Fraction(str(threshold))) - n_common
    features = mix64(np.arange(n_common + n_different) + rng.randrange(2**40))
    split = rng.randint(0, n_different)
    pair = [features[: n_common + split], features[split:]]
    sets = RaggedArray(
        np.concatenate(pair),
        sizes_to_offsets([len(feature_set) for feature_set in pair]),
    )
    signatures, set_indices = scheme.signatures(sets)
    shared = np.intersect1d(signatures[set_indices == 0], signatures[set_indices == 1])
    assert (
        np.bincount(set_indices, minlength=2).tolist()
        == scheme.n_signatures(sets.sizes).tolist()
    )
    if n_different:
        n_droppable = scheme.spare_signatures(sets.sizes).max(axis=1)
        assert (np.bincount(shared & 1, minlength=2) > np.maximum(n_droppable, 0)).any()


@pytest.mark.parametrize(
    ("width", "threshold", "block_shingles"), [(4, "0.85", 4_000), (5, "0.8", 200_000)]
)
def test_groups_and_pairs_match_brute_force(spark, width, threshold, block_shingles):
    rows = generate_near_duplicates()
    join = JaccardJoin(
        make_documents_df(spark, rows), width, float(threshold), block_shingles
    )
    assert_same_rows(
        join.groups().drop("n_rows"), brute_force_groups(rows, width, threshold)
    )

    min_ids = {shingles(text, width): doc_id for doc_id, text in reversed(rows)}
    members = [
        (doc_id, len(shingles(text, width)), min_ids[shingles(text, width)])
        for doc_id, text in rows
    ]
    assert_same_rows(join.membership(), members)
    similar_pairs = [
        (a, b)
        for a, b in combinations(sorted(min_ids, key=min_ids.get), 2)
        if meets_jaccard_threshold(a, b, threshold)
    ]
    assert_same_rows(
        join.pairs(),
        [(min_ids[a], min_ids[b], len(a & b), len(a | b)) for a, b in similar_pairs],
    )


def test_groups_handle_edge_case_rows(spark):
    boundary_words = generate_prose(5, 23).split()
    rows = [
        *EDGE_CASE_ROWS,
        (1, LONG_TEXT + " more"),
        (2, generate_prose(9008)),
        (3, None),
        (4, ""),
    ]
    # Sharing 17 of 20 shingles is exactly at the threshold, and an id with two different texts merges two groups.
    rows += [(5, " ".join(boundary_words)), (6, " ".join(boundary_words[:20]))]
    rows += [
        (7, generate_prose(7)),
        (8, generate_prose(8)),
        (9, generate_prose(7)),
        (9, generate_prose(8)),
    ]
    groups = collect_sorted_rows(
        JaccardJoin(make_documents_df(spark, rows), 4, 0.85).groups().drop("n_rows")
    )
    assert Counter(groups) == Counter(brute_force_groups(rows, 4, "0.85"))
    assert {(6, 17, 5), (8, 117, 7), (9001, 0, 9001), (None, 117, None)} <= set(groups)


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        (3, generate_prose(1)),
        (1, apply_random_edits(generate_prose(1), 1, 0)),
        (2, generate_prose(1)),
        (4, generate_prose(2)),
        (4, generate_prose(2)),
        (None, generate_prose(2)),
    ]
    docs = make_documents_df(spark, [*rows, (5, None), (6, None)])
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert [row[0] for row in collect_sorted_rows(deduplicated)] == [None, 1, 4, 5, 6]


def test_rejects_low_threshold():
    with pytest.raises(ValueError, match="thresholds"):
        PartEnum(0.2)
