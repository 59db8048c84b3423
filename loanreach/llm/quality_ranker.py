"""Document quality classifier trained on pairwise preferences (Bradley and Terry, 1952).

A document's strength is a linear function of its text features. The probability that one document is preferred
to another is the sigmoid of their difference in strength. Strengths only define a ranking, so the rejection
threshold is set at a quantile of the whole corpus.
"""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    exp,
    lit,
    posexplode,
    xxhash64,
)

from loanreach.llm.arrays import RaggedArray, lists_to_matrix
from loanreach.llm.frames import select_keyed_texts, drop_rejected_texts
from loanreach.llm.texts import map_texts, hash_shingles, hash_words
from loanreach.llm.training import fit_logistic, sample_labels, with_texts
from loanreach.operators.numbering import add_row_number
from loanreach.sources.scratch import materialize

MAX_TRAINING_ROWS = 20_000
PAIRS_PER_DOCUMENT = 4
PENALTY = 1.0

# ASCII character classes whose frequencies are used as features. Non-ASCII bytes count as lowercase letters
# so that script and language don't become quality signals.
_CONTROL_CHARS = "".join(
    chr(code) for code in (*range(32), 127) if chr(code) not in string.whitespace
)
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n\r\v\f",
    _CONTROL_CHARS,
)
_CHAR_CLASSES += tuple(string.punctuation)
_BYTE_TO_CHAR_CLASS = np.array(
    [
        sum(i for i, chars in enumerate(_CHAR_CLASSES) if chr(byte) in chars)
        for byte in range(256)
    ]
)

# Long texts naturally repeat words, so n-grams of these sizes only count as duplicates within the same chunk.
_REPEAT_WIDTHS = (1, 2, 5)
_CHUNK_WORDS = 256

N_FEATURES = 2 * (len(_CHAR_CLASSES) + len(_REPEAT_WIDTHS) + 1) + 1


class Ranker(NamedTuple):
    """Linear model over text features. If ``calibrated``, strength is also the log-odds that a document is good."""

    weights: np.ndarray
    offset: float = 0.0
    calibrated: bool = False


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return each text's character-class and repetition ratios, their square roots and an inverse-length feature."""
    text_bytes = RaggedArray.of_bytes(texts)
    words = hash_words(texts)
    bin_indices = (
        text_bytes.rows() * len(_CHAR_CLASSES) + _BYTE_TO_CHAR_CLASS[text_bytes.values]
    )
    class_counts = np.bincount(
        bin_indices, minlength=len(texts) * len(_CHAR_CLASSES)
    ).reshape(-1, len(_CHAR_CLASSES))
    adjacent_repeats = words.holding(
        (words.values == np.roll(words.values, 1)) & (words.positions() > 0)
    )
    ratios = [
        class_counts / np.maximum(text_bytes.sizes, 1)[:, None],
        adjacent_repeats.sums() / np.maximum(words.sizes, 1),
    ]
    for width in _REPEAT_WIDTHS:
        ngrams = hash_shingles(words, width)
        chunk_ngrams = ngrams.holding(
            ngrams.values + (ngrams.positions() // _CHUNK_WORDS).view(np.uint64)
        )
        ratios.append(
            (ngrams.sizes - chunk_ngrams.distinct().sizes) / np.maximum(ngrams.sizes, 1)
        )
    ratios = np.column_stack(ratios)
    return np.column_stack([ratios, np.sqrt(ratios), 1 / np.sqrt(1 + words.sizes)])


def _with_features(docs: DataFrame, keep: list[str]) -> DataFrame:
    def compute_features(texts: pa.Array) -> list[pa.Array]:
        return [RaggedArray.of_matrix(extract_text_features(texts)).to_arrow()]

    return map_texts(docs, compute_features, "features array<double>", keep)


def _fit_bradley_terry(feature_diffs: np.ndarray) -> np.ndarray:
    """Fit Bradley-Terry weights on pairwise feature differences (preferred minus other)."""
    return fit_logistic(feature_diffs, np.ones(len(feature_diffs)), PENALTY)


def fit_ranker_from_preferences(
    pairs: DataFrame, max_pairs: int = MAX_TRAINING_ROWS
) -> Ranker:
    """Fit a ranker on at most ``max_pairs`` deduplicated ``(preferred, other)`` text pairs."""
    keyed_df = pairs.select(
        xxhash64("preferred", lit(0), "other").alias("pair"), "preferred", "other"
    )
    sample_keys_df = keyed_df.select("pair").distinct().orderBy("pair").limit(max_pairs)
    sample_df = keyed_df.join(broadcast(sample_keys_df), "pair").distinct()
    exploded_df = sample_df.select(
        "pair", posexplode(array("preferred", "other")).alias("side", "text")
    )
    table = (
        _with_features(exploded_df, ["pair", "side"])
        .toArrow()
        .sort_by([("pair", "ascending"), ("side", "ascending")])
    )
    features = lists_to_matrix(table["features"], N_FEATURES)
    return Ranker(_fit_bradley_terry(features[0::2] - features[1::2]))


def fit_ranker_from_labels(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> Ranker:
    """Fit a ranker on at most ``max_rows`` documents with a ``(doc_id, label)`` row, preferring label 1 to 0.

    Each document is paired with a few random documents of the other class, avoiding a full cross product. If
    either class is missing there are no pairs, and the ranker gives every document the same strength.
    """
    sample_df = with_texts(sample_labels(docs, labels, max_rows), docs)
    table = _with_features(sample_df, ["doc_id", "label"]).toArrow().sort_by("doc_id")
    features = lists_to_matrix(table["features"], N_FEATURES)
    is_positive = table["label"].to_numpy() == 1
    positives = np.flatnonzero(is_positive)
    negatives = np.flatnonzero(~is_positive)
    if not (len(positives) and len(negatives)):
        return Ranker(np.zeros(N_FEATURES))
    n_pairs = PAIRS_PER_DOCUMENT * max(len(positives), len(negatives))
    preferred_idx = np.resize(positives, n_pairs)
    other_idx = np.random.default_rng(0).permutation(np.resize(negatives, n_pairs))
    features_f32 = features.astype(np.float32)
    weights = _fit_bradley_terry(features_f32[preferred_idx] - features_f32[other_idx])
    calibration_features = np.column_stack([features @ weights, np.ones(len(features))])
    scale, intercept = fit_logistic(calibration_features, is_positive, penalty=0.01)
    return Ranker(scale * weights, float(intercept), calibrated=True)


def classify_quality(
    docs: DataFrame,
    ranker: Ranker,
    reject_fraction: float | None = None,
    min_score: float = 0.3,
) -> DataFrame:
    """Return ``(doc_id, text_key, strength, score, kept)`` per row, rejecting the bottom ``reject_fraction``.

    The quantile is exact and computed over all rows. By default it minimises a calibrated ranker's expected
    errors on this corpus, so nothing is rejected from a clean corpus; for an uncalibrated ranker it is 0.
    ``score`` increases with strength from 0 to 1 and equals ``min_score`` at the quantile. Rows tied across the
    quantile are all kept. Null text is scored as an empty string. Null ids and duplicate rows get no special
    handling. Empty input returns an empty DataFrame.
    """
    if reject_fraction is not None and not 0 <= reject_fraction <= 1:
        raise ValueError("reject_share must lie between 0 and 1")

    def compute_strengths(texts: pa.Array) -> list[np.ndarray]:
        return [
            (extract_text_features(texts) * ranker.weights).sum(axis=1) + ranker.offset
        ]

    strengths_df = materialize(
        map_texts(
            select_keyed_texts(docs),
            compute_strengths,
            "strength double",
            ["doc_id", "text_key"],
        )
    )
    n_rows, n_negative = strengths_df.agg(
        count("*"), count_if(col("strength") < 0)
    ).first()
    if reject_fraction is None:
        reject_fraction = n_negative / n_rows if n_rows and ranker.calibrated else 0
    threshold = _find_strength_threshold(strengths_df, round(reject_fraction * n_rows))
    score = min_score / (min_score + (1 - min_score) * exp(threshold - col("strength")))
    return strengths_df.withColumn("score", score).withColumn(
        "kept", col("score") >= min_score
    )


def _find_strength_threshold(strengths_df: DataFrame, n_rejected: int) -> float:
    """Return the strength midway between the lowest ``n_rejected`` rows and the rest."""
    # Also sort by id so that duplicate texts are spread across tasks instead of skewing one.
    ranked_df = add_row_number(
        strengths_df.select("strength", "doc_id"), ["strength", "doc_id"], "rank"
    )
    boundary_strengths = dict(
        ranked_df.where(col("rank").isin(n_rejected, n_rejected + 1))
        .select("rank", "strength")
        .collect()
    )
    if n_rejected + 1 not in boundary_strengths:
        return boundary_strengths.get(n_rejected, 0.0) + 1
    return sum(boundary_strengths.values()) / len(boundary_strengths)


def drop_low_quality(
    docs: DataFrame, ranker: Ranker, reject_fraction: float | None = None
) -> DataFrame:
    """Drop the rows rejected by ``classify_quality``, preserving all input columns."""
    return drop_rejected_texts(
        docs, classify_quality(docs, ranker, reject_fraction).where(~col("kept"))
    )
