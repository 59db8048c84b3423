"""Language identification by error-correcting output codes (Dietterich and Bakiri, 1995).

Every language has a codeword, and one binary classifier over hashed byte n-grams predicts each bit. A text is
assigned the language whose codeword is nearest by loss-weighted decoding (Escalera, Pujol and Radeva, 2010), which
weights each bit by its classifier's accuracy on that language.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, lit, pmod, xxhash64

from loanreach.llm.arrays import RaggedArray, lists_to_matrix
from loanreach.llm.texts import map_texts
from loanreach.llm.training import fit_logistic

UNDETERMINED = "und"
MAX_TRAINING_ROWS = 3_000
PENALTY = 0.02

NGRAM_BYTES = (2, 3, 4)
BUCKET_BITS = 12

# Up to this many languages, use the exhaustive code, which has one bit per binary split of the languages.
MAX_EXHAUSTIVE_LANGUAGES = 6

_LETTER = r"\p{L}"
_LETTER_OR_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)], np.uint8
)
# Multiplier for 32-bit Fibonacci hashing.
_MULTIPLIER = np.uint32(2654435769)


class LanguageModel(NamedTuple):
    """A fitted language classifier.

    ``codewords`` (-1 or 1) and ``reliability`` have shape (languages, bits); ``weights`` has shape (buckets, bits).
    """

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def distances(self, margins: np.ndarray) -> np.ndarray:
        """Return the weighted logistic loss of each row of bit predictions against each language's codeword."""
        positive_loss = np.logaddexp(0, -margins)
        negative_loss = np.logaddexp(0, margins)
        is_positive = self.codewords > 0
        return (
            positive_loss @ (self.reliability * is_positive).T
            + negative_loss @ (self.reliability * ~is_positive).T
        )


def make_codewords(n_languages: int) -> np.ndarray:
    """Return the exhaustive code if there are few languages, otherwise the best-separated of several random codes."""
    if n_languages <= MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, 2 ** max(n_languages - 1, 0))
        return 2 * ((splits >> np.arange(n_languages)[:, None]) & 1) - 1
    rng = np.random.default_rng(0)
    balanced_code = np.tile(
        np.resize([1.0, -1.0], n_languages)[:, None],
        math.ceil(10 * math.log2(n_languages)),
    )
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(50))
    return min(candidates, key=lambda code: np.triu(code @ code.T, 1).max()).astype(int)


def extract_ngram_features(texts: pa.Array) -> np.ndarray:
    """Return the square root of each n-gram hash bucket's relative frequency, per text.

    Case, digits and ASCII punctuation are ignored.
    """
    padding = max(NGRAM_BYTES) - 1
    n_buckets = 1 << BUCKET_BITS
    prefix, suffix, separator = (
        pa.scalar(text, texts.type) for text in (" ", " " * padding, "")
    )
    text_bytes = RaggedArray.of_bytes(
        pc.binary_join_element_wise(prefix, pc.utf8_lower(texts), suffix, separator)
    )
    letters = np.append(_LETTER_OR_SPACE[text_bytes.values], np.zeros(4, np.uint8))
    byte_windows = np.ndarray(
        len(text_bytes.values), "<u4", letters, strides=(1,)
    ).copy()
    # N-grams that start in the padding would cross into the next text, so count them in an extra row that is dropped.
    row_offsets = text_bytes.rows() * n_buckets
    row_offsets[text_bytes.offsets[1:, None] - np.arange(1, padding + 1)] = (
        len(texts) * n_buckets
    )
    counts = np.zeros((len(texts) + 1) * n_buckets, np.float32)
    for size in NGRAM_BYTES:
        bucket = ((byte_windows & np.uint32(256**size - 1)) * _MULTIPLIER) >> (
            32 - BUCKET_BITS
        )
        counts += np.bincount(row_offsets + bucket, minlength=len(counts))
    ngram_totals = len(NGRAM_BYTES) * (text_bytes.sizes - padding)
    return np.sqrt(
        counts.reshape(-1, n_buckets)[:-1] / ngram_totals[:, None].astype(np.float32)
    )


def _training_sample(docs: DataFrame, max_rows: int) -> DataFrame:
    """Sample roughly the same number of rows per language, with a ``turn`` sort key that interleaves the languages."""
    labelled = docs.select("doc_id", "text", col("lang").cast("string")).where(
        col("lang").isNotNull()
    )
    lang_counts = (
        labelled.groupBy("lang").count().orderBy(desc("count"), "lang").limit(max_rows)
    )
    quota = max_rows / max(lang_counts.count(), 1)
    sort_key = pmod(xxhash64("doc_id", "text"), lit(2**53)) / 2**53 * col("count")
    sampled = (
        labelled.join(broadcast(lang_counts), "lang")
        .withColumn("turn", sort_key)
        .where(col("turn") < quota)
    )
    return (
        sampled.where(col("text").rlike(_LETTER))
        .select("turn", "lang", "text")
        .distinct()
    )


def fit_language_model(
    docs: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` of at most ``max_rows`` rows, balanced across languages.

    Rows with a null language or no letters are ignored, and duplicate rows count once. Each row uses
    16 kB of memory during fitting.
    """

    def featurise_batch(texts: pa.Array) -> list[pa.Array]:
        return [RaggedArray.of_matrix(extract_ngram_features(texts)).to_arrow()]

    sample = map_texts(
        _training_sample(docs, max_rows),
        featurise_batch,
        "features array<float>",
        ["turn", "lang"],
    )
    table = sample.orderBy("turn", "lang").limit(max_rows).toArrow()
    languages, labels = np.unique(
        np.array(table["lang"].to_pylist(), object), return_inverse=True
    )
    features = lists_to_matrix(table["features"], 1 << BUCKET_BITS)
    codewords = make_codewords(len(languages))
    weights = fit_logistic(features, codewords[labels] > 0, PENALTY).astype(np.float32)
    n_correct = np.ones(codewords.shape)
    np.add.at(n_correct, labels, (features @ weights) * codewords[labels] > 0)
    return LanguageModel(
        languages.tolist(),
        codewords,
        weights,
        n_correct / n_correct.sum(axis=1, keepdims=True),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score_gap: float = 0.5
) -> DataFrame:
    """Predict ``(doc_id, lang_pred, score, runner_up, ambiguous)`` for every row, using only its full text.

    ``score`` is the nearest codeword's softmax probability over all losses. A text is ``ambiguous`` if its score
    exceeds the runner-up's by less than ``min_score_gap``. Ties go to the language that sorts first. A text that is
    null or has no letters is ``und`` with score 0 and ambiguous, as is every text if the model has no
    languages. Null ids and duplicate rows get no special handling. Empty input gives empty output.
    """
    # Pad with two zero-probability entries so that a top prediction and a runner-up always exist.
    languages = np.array([*model.languages, None, None], object)

    def predict_batch(texts: pa.Array) -> list:
        margins = extract_ngram_features(texts).astype(np.float64) @ model.weights
        logits = -model.distances(margins) * model.codewords.shape[1]
        probs = np.exp(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True))
        probs = np.pad(probs, [(0, 0), (0, 2)])
        best, runner_up = np.argsort(-probs, axis=1, kind="stable")[:, :2].T
        is_identifiable = pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        ) & bool(model.languages)
        rows = np.arange(len(texts))
        return [
            np.where(is_identifiable, languages[best], UNDETERMINED),
            np.where(is_identifiable, probs[rows, best].round(9), 0.0),
            np.where(is_identifiable, languages[runner_up], None),
            ~is_identifiable
            | (probs[rows, best] - probs[rows, runner_up] < min_score_gap),
        ]

    return map_texts(
        docs,
        predict_batch,
        "lang_pred string, score double, runner_up string, ambiguous boolean",
    )
