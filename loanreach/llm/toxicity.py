"""Toxic span detection and document scoring with a word-level conditional random field (CRF).

The CRF is trained on texts annotated with toxic spans. When only document-level labels are available,
``mark_spans`` first infers which words explain the labels. A word is a case-insensitive run of letters and
digits, and a span is a pair of zero-based character offsets ``(start, end)`` with an exclusive end.
"""

import math
import sys
import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    get,
    least,
    lit,
    size,
    struct,
    xxhash64,
)

from loanreach.llm.arrays import (
    RaggedArray,
    lists_to_matrix,
    sizes_to_offsets,
    hash_spans,
)
from loanreach.llm.chain_crf import ChainModel, fit_chain_crf, forward_backward
from loanreach.llm.texts import flat_map_texts, map_texts
from loanreach.llm.training import fit_logistic, sample_labels, sigmoid, with_texts
from loanreach.sources.scratch import materialize

MAX_LABELLED_ROWS = 20_000
MAX_PASSAGES = 20_000
MAX_VOCABULARY = 100_000

# The CRF trains on passages around words tagged anywhere in the data, with this many context words on each side.
CONTEXT_WORDS = 3
# L2 penalties for the current-word, previous-word and next-word features.
PENALTIES = (0.02, 5.0, 5.0)

# A word can explain toxic labels only if at least this fraction of the documents containing it are toxic.
MIN_PRECISION = 0.75

SPANS = "array<struct<start: int, end: int>>"


def _build_lowercase_table() -> np.ndarray:
    """Build a lookup table mapping each code point to its lowercase form, or to 0 for non-word characters."""
    codes = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    is_word_char = np.strings.isalnum(codes.view("U1"))
    is_word_char[
        [code for code in range(0x3100) if unicodedata.category(chr(code))[0] == "M"]
    ] = True
    uppercase_codes = np.flatnonzero(np.strings.isupper(codes.view("U1")))
    codes[uppercase_codes] = [ord(chr(code).lower()[0]) for code in uppercase_codes]
    return codes * is_word_char


class Words(NamedTuple):
    """Word hashes for a batch of texts, with each word's character offsets within its text."""

    hashes: RaggedArray
    starts: np.ndarray
    ends: np.ndarray

    def ids(self, vocabulary: np.ndarray) -> RaggedArray:
        """Return each word's 1-based vocabulary index, or 0 for out-of-vocabulary words."""
        indices = pc.index_in(
            pa.array(self.hashes.values), pa.array(vocabulary, pa.int64())
        )
        return self.hashes.holding(indices.fill_null(-1).to_numpy() + 1)

    def spans(self, is_tagged: np.ndarray) -> pa.ListArray:
        """Return the spans of consecutive tagged words in each text."""
        run_starts, run_ends = self.hashes.holding(is_tagged).runs()
        bounds = pa.StructArray.from_arrays(
            [self.starts[run_starts.values], self.ends[run_ends - 1]], ["start", "end"]
        )
        return pa.ListArray.from_arrays(run_starts.offsets.astype(np.int32), bounds)

    def tags(self, spans: pa.ListArray) -> np.ndarray:
        """Return a boolean mask of the words that overlap a span in their text."""
        span_row_keys = pc.list_parent_indices(spans).to_numpy() << 32
        bounds = spans.flatten()
        row_keys = self.hashes.rows() << 32
        start_idx = np.searchsorted(
            row_keys + self.ends,
            span_row_keys + bounds.field("start").to_numpy(),
            "right",
        )
        end_idx = np.searchsorted(
            row_keys + self.starts, span_row_keys + bounds.field("end").to_numpy()
        )
        deltas = np.bincount(start_idx, minlength=len(row_keys) + 1) - np.bincount(
            end_idx, minlength=len(row_keys) + 1
        )
        return np.cumsum(deltas)[:-1] > 0


class _WordSplitter:
    """Splits texts into ``Words``. The character lookup table is built lazily inside the task."""

    folded = None

    def __call__(self, texts: pa.Array) -> Words:
        if self.folded is None:
            self.folded = _build_lowercase_table()
        codes = np.frombuffer(
            RaggedArray.of_bytes(texts).values.tobytes().decode().encode("utf-32-le"),
            "<u4",
        )
        characters = RaggedArray(
            self.folded[codes], sizes_to_offsets(pc.utf8_length(texts))
        )
        starts, ends = characters.holding(characters.values > 0).runs()
        hashes = hash_spans(
            characters.values.view(np.uint8), 4 * starts.values, 4 * ends
        ).view(np.int64)
        text_start = starts.spread(characters.offsets[:-1])
        return Words(
            starts.holding(hashes),
            *((pos - text_start).astype(np.int32) for pos in (starts.values, ends)),
        )


def _neighbours(words: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's previous and next value within its row, with 0 at row boundaries."""
    has_previous = words.positions() > 0
    return np.roll(words.values, 1) * has_previous, np.roll(
        words.values * has_previous, -1
    )


class SpanTagger(NamedTuple):
    """A CRF whose features are the vocabulary ids of each word and its two neighbours.

    ``calibration`` holds the weights that map a text's ``_calibration_features`` to the log-odds that it is toxic.
    """

    vocabulary: np.ndarray
    chain: ChainModel
    calibration: np.ndarray | None = None

    def marginals(self, words: Words) -> RaggedArray:
        scores = self.chain.scores(
            _context_features(words.ids(self.vocabulary), len(self.vocabulary))
        )
        probabilities = forward_backward(
            words.hashes.holding(scores), self.chain.coupling
        ).tagged
        # Round off floating-point noise, which depends on a text's position in its batch.
        return words.hashes.holding(probabilities.round(9))


def _calibration_features(marginals: RaggedArray) -> np.ndarray:
    """Return per-text features: log1p of the expected toxic word count, log1p of the word count, and an intercept."""
    n_words = marginals.sizes
    expected_toxic = np.bincount(marginals.rows(), marginals.values, len(n_words))
    return np.column_stack(
        [np.log1p(expected_toxic), np.log1p(n_words), np.ones(len(n_words))]
    )


def _context_features(ids: RaggedArray, vocab_size: int) -> np.ndarray:
    return (
        np.stack([ids.values, *_neighbours(ids)])
        + (vocab_size + 1) * np.arange(len(PENALTIES))[:, None]
    )


def mark_spans(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_LABELLED_ROWS
) -> DataFrame:
    """Infer ``(text, spans)`` for at most ``max_rows`` documents from ``(doc_id, label)`` rows, where 1 is toxic.

    In toxic documents, spans cover the words that explain the labels. Other documents have no spans.
    """
    sample = materialize(with_texts(sample_labels(docs, labels, max_rows), docs))
    toxic_words = _select_toxic_words(sample)
    splitter = _WordSplitter()

    def annotate_batch(batch: pa.RecordBatch) -> list:
        words = splitter(batch["text"])
        in_toxic_text = words.hashes.spread(batch["label"].to_numpy() == 1)
        return [
            batch["text"],
            words.spans(in_toxic_text & (words.ids(toxic_words).values > 0)),
        ]

    return flat_map_texts(
        sample, annotate_batch, f"text string, spans {SPANS}", ["label"]
    )


def _find_candidate_words(sample: DataFrame, toxic_rate: float) -> DataFrame:
    """Return ``(word, docs, evidence)`` for words that occur predominantly in the sample's toxic ``docs``.

    A word's support is its number of distinct neighbours in those documents, so benign words in a heavily
    duplicated toxic text have low support. ``evidence`` is the log-likelihood ratio of toxic versus benign.
    """
    splitter = _WordSplitter()

    def get_first_occurrences(batch: pa.RecordBatch) -> list:
        words = splitter(batch["text"]).hashes
        _, first_idx = np.unique(words.values + words.rows(), return_index=True)
        columns = [
            words.spread(batch["doc_id"].to_numpy()),
            words.values,
            *_neighbours(words),
        ]
        return [column[first_idx] for column in columns]

    def get_doc_frequencies(batch: pa.RecordBatch) -> list:
        return np.unique(
            splitter(batch["text"]).hashes.distinct().values, return_counts=True
        )

    schema = "doc_id long, word long, before long, after long"
    toxic_occurrences = flat_map_texts(
        sample.where(col("label") == 1), get_first_occurrences, schema, ["doc_id"]
    )
    clean_batch_counts = flat_map_texts(
        sample.where(col("label") == 0), get_doc_frequencies, "word long, n long"
    )
    # Each word has one row per document, so the sample size limit also bounds the collected sets.
    n_neighbours = least(size(collect_set("before")), size(collect_set("after")))
    toxic_stats = toxic_occurrences.groupBy("word").agg(
        collect_list("doc_id").alias("docs"), n_neighbours.alias("support")
    )
    clean_counts = clean_batch_counts.groupBy("word").agg(F.sum("n").alias("n_clean"))

    support = col("support")
    n_clean = coalesce("n_clean", lit(0))
    toxic_weight = math.log(MIN_PRECISION / toxic_rate)
    clean_weight = math.log((1 - toxic_rate) / (1 - MIN_PRECISION))
    word_stats = toxic_stats.where(support > 1).join(clean_counts, "word", "left")
    candidates = word_stats.where(support >= MIN_PRECISION * (support + n_clean))
    return candidates.select(
        "word",
        "docs",
        (support * toxic_weight - n_clean * clean_weight).alias("evidence"),
    )


def _select_toxic_words(sample: DataFrame) -> np.ndarray:
    """Select candidate words that exceed the significance threshold or rank highest in multiple documents."""
    n_toxic, n_labelled = sample.agg(count_if(col("label") == 1), count("*")).first()
    candidates = materialize(
        _find_candidate_words(sample, min((n_toxic + 1) / (n_labelled + 2), 0.5))
    )
    # Correct for multiple comparisons: larger samples have more rare words that may correlate with the label by chance.
    significant = candidates.where(col("evidence") > math.log(n_labelled + 1)).select(
        "evidence", "word"
    )
    per_document = candidates.withColumn("doc_id", explode("docs")).groupBy("doc_id")
    top_words = per_document.agg(F.max(struct("evidence", "word")).alias("best"))
    recurring_top_words = (
        top_words.groupBy("best").count().where(col("count") > 1).select("best.*")
    )
    selected = (
        significant.union(recurring_top_words)
        .distinct()
        .orderBy(desc("evidence"), "word")
    )
    return selected.limit(MAX_VOCABULARY).toArrow()["word"].to_numpy()


def _extract_passages(ids: RaggedArray) -> RaggedArray:
    """Return the word indices of the context window around each in-vocabulary word, clipped to its text."""
    centres = np.flatnonzero(ids.values)
    row = ids.rows()[centres]
    starts = np.maximum(centres - CONTEXT_WORDS, ids.offsets[row])
    sizes = np.minimum(centres + CONTEXT_WORDS + 1, ids.offsets[row + 1]) - starts
    passages = RaggedArray(np.repeat(starts, sizes), sizes_to_offsets(sizes))
    return passages.holding(passages.values + passages.positions())


def fit_tagger(
    annotated: DataFrame,
    max_passages: int = MAX_PASSAGES,
    max_rows: int = MAX_LABELLED_ROWS,
) -> SpanTagger:
    """Fit a tagger on ``(text, spans)``, using up to ``max_passages`` for the CRF and ``max_rows`` for calibration.

    The vocabulary is the ``MAX_VOCABULARY`` most frequently tagged words. Null and empty spans are ignored. If
    there are no spans, the tagger flags nothing as toxic.
    """
    splitter = _WordSplitter()
    valid_spans = F.filter(
        col("spans").cast(SPANS),
        lambda span: (span.start >= 0) & (span.start < span.end),
    )
    annotated = materialize(annotated.select("text", valid_spans.alias("spans")))

    def get_tagged_words(batch: pa.RecordBatch) -> list:
        words = splitter(batch["text"])
        return [words.hashes.values[words.tags(batch["spans"])]]

    tagged_words = flat_map_texts(
        annotated.where(size("spans") > 0), get_tagged_words, "word long", ["spans"]
    )
    top_words = (
        tagged_words.groupBy("word")
        .count()
        .orderBy(desc("count"), "word")
        .limit(MAX_VOCABULARY)
    )
    vocabulary = top_words.toArrow()["word"].to_numpy()

    def build_passages(batch: pa.RecordBatch) -> list:
        words = splitter(batch["text"])
        ids = words.ids(vocabulary)
        windows = _extract_passages(ids)
        columns = [words.hashes.values, ids.values, words.tags(batch["spans"])]
        hashes, ids, tags = (
            windows.holding(column[windows.values]) for column in columns
        )
        return [hashes.sums().view(np.int64), ids.to_arrow(), tags.to_arrow()]

    passages = flat_map_texts(
        annotated,
        build_passages,
        "wording long, ids array<int>, tags array<boolean>",
        ["spans"],
    )
    table = (
        passages.distinct()
        .orderBy(xxhash64("wording"), "ids", "tags")
        .limit(max_passages)
        .toArrow()
    )
    features = _context_features(RaggedArray.of_lists(table["ids"]), len(vocabulary))
    tags = RaggedArray.of_lists(table["tags"])
    tagger = SpanTagger(
        vocabulary,
        fit_chain_crf(features, tags, np.repeat(PENALTIES, len(vocabulary) + 1)),
    )
    return tagger._replace(calibration=_calibrate(tagger, annotated, max_rows))


def _calibrate(tagger: SpanTagger, annotated: DataFrame, max_rows: int) -> np.ndarray:
    """Fit a logistic regression predicting whether a text has a span from its expected toxic word count and length."""
    splitter = _WordSplitter()

    def compute_features(texts: pa.Array) -> list[pa.Array]:
        return [
            RaggedArray.of_matrix(
                _calibration_features(tagger.marginals(splitter(texts)))
            ).to_arrow()
        ]

    labelled = annotated.select(
        "text",
        xxhash64("text").alias("draw"),
        get("spans", 0).isNotNull().alias("toxic"),
    )
    examples = map_texts(
        labelled, compute_features, "totals array<double>", ["draw", "toxic"]
    )
    table = examples.orderBy("draw", "toxic").limit(max_rows).toArrow()
    return fit_logistic(
        lists_to_matrix(table["totals"], 3), table["toxic"].to_numpy(), penalty=0.1
    )


def tag_toxicity(
    docs: DataFrame, tagger: SpanTagger, min_probability: float = 0.5
) -> DataFrame:
    """Return ``(doc_id, score, toxic_words, spans)`` for every row, using the marginals of all words in its text.

    ``toxic_words`` is the sum of the marginals, and ``spans`` are the runs of words at or above
    ``min_probability``. ``score`` is the calibrated probability that the text is toxic given that sum and its
    length. It is capped at the highest marginal, so a text without a toxic span is never classified as toxic.
    Null texts and texts without words score 0. Null ids and duplicate rows are processed like any other row.
    Empty input gives empty output.
    """
    splitter = _WordSplitter()

    def score_batch(texts: pa.Array) -> list:
        words = splitter(texts)
        marginals = tagger.marginals(words)
        features = _calibration_features(marginals)
        max_marginal = np.zeros(len(texts))
        np.maximum.at(max_marginal, marginals.rows(), marginals.values)
        score = np.minimum(
            sigmoid((features * tagger.calibration).sum(axis=1)), max_marginal
        )
        return [
            score,
            np.expm1(features[:, 0]),
            words.spans(marginals.values >= min_probability),
        ]

    return map_texts(
        docs, score_batch, f"score double, toxic_words double, spans {SPANS}"
    )
