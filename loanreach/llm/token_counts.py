"""Exact token statistics from a histogram of sequence lengths.

The corpus is tokenized once and aggregated to one row per distinct length, which is fewer than sqrt(2 T) + 1 rows
for T tokens. Suffix sums over those rows give totals, quantiles and the effect of any context limit.
"""

from collections.abc import Callable, Sequence
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, floor, lit, when
from tokenizers import Tokenizer

from loanreach.llm.frames import with_running_sums
from loanreach.llm.piece_model import (
    ENCODING_BATCH_BYTES,
    SentencePieceModel,
    get_tokenizer_path,
)
from loanreach.llm.texts import map_texts
from loanreach.sources.scratch import materialize

LENGTHS_PER_BUCKET = 4096


def _load_token_counter(path: str) -> Callable[[pa.Array], list[int]]:
    if not path.endswith(".json"):
        model = SentencePieceModel(path)
        return lambda texts: [len(ids) for ids, _ in model.encode(texts)]
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def count_batch_tokens(texts: pa.Array) -> list[int]:
        # Encode literal special tokens as plain text. Set here because the flag isn't serialized to executors.
        tokenizer.encode_special_tokens = True
        return [
            len(tokenizer.encode(text, add_special_tokens=False))
            for text in texts.to_pylist()
        ]

    return count_batch_tokens


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    keep_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return ``keep_cols`` and ``n_tokens`` for each untruncated text, excluding BOS/EOS; 0 if null or empty.

    The tokenizer is a SentencePiece model or a ``.json`` file from the tokenizers library.
    """
    counter = _load_token_counter(tokenizer_path or get_tokenizer_path())
    return map_texts(
        docs,
        lambda texts: [counter(texts)],
        "n_tokens long",
        keep_cols,
        ENCODING_BATCH_BYTES,
    )


def length_histogram(
    docs: DataFrame, tokenizer_path: str | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per distinct sequence length ``n_tokens`` within each ``by`` group.

    ``n_docs`` counts documents of this length. ``docs_at_least`` and ``tokens_at_least`` are suffix sums over this
    and all greater lengths, and ``total_docs`` and ``total_tokens`` are the group totals. ``quantile`` is the
    fraction of documents of at most this length. ``truncated_tokens`` is the group's token count after
    truncating every document to this length.

    All rows are counted, including duplicates and null ids. Null keys form a group. Empty input gives empty output.
    """
    length = col("n_tokens")
    n_docs = col("n_docs")
    counts = (
        count_tokens(docs, tokenizer_path, by)
        .groupBy(*by, length)
        .agg(count("*").alias("n_docs"))
    )
    sum_exprs = {"docs_at_least": n_docs, "tokens_at_least": n_docs * length}
    suffix_sums = with_running_sums(
        materialize(counts),
        by,
        -floor(length / LENGTHS_PER_BUCKET),
        [length.desc()],
        sum_exprs,
    )
    docs_at_least, tokens_at_least = map(col, sum_exprs)
    total_docs, total_tokens = (col(f"{name}_total") for name in sum_exprs)
    return suffix_sums.select(
        *by,
        length,
        n_docs,
        *sum_exprs,
        total_docs.alias("total_docs"),
        total_tokens.alias("total_tokens"),
        ((total_docs - docs_at_least + n_docs) / total_docs).alias("quantile"),
        (total_tokens - tokens_at_least + length * docs_at_least).alias(
            "truncated_tokens"
        ),
    )


def length_quantiles(
    histogram: DataFrame, probabilities: Sequence[float], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(share, n_tokens)``: the smallest length whose cumulative document fraction reaches each probability."""
    prob_array = array(*(lit(Decimal(str(p))) for p in probabilities)).cast(
        "array<decimal(13,12)>"
    )
    docs_at_most = col("total_docs") - col("docs_at_least") + col("n_docs")
    candidates = histogram.withColumn("share", explode(prob_array)).where(
        docs_at_most >= col("share") * col("total_docs")
    )
    return candidates.groupBy(*by, col("share").cast("double").alias("share")).agg(
        F.min("n_tokens").alias("n_tokens")
    )


def truncated_totals(
    histogram: DataFrame, limits: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(context_limit, docs_cut, tokens_lost, truncated_tokens)`` for truncation at each limit."""
    limit = col("context_limit")
    exploded = histogram.withColumn(
        "context_limit", explode(lit(list(limits)).cast("array<long>"))
    )
    # Suffix sums never increase with length, so the max above a limit is the value at the first length above it.
    docs_over_limit, original_tokens = (
        F.max(when(col("n_tokens") > limit, col(sum_col)).otherwise(0))
        for sum_col in ("docs_at_least", "tokens_at_least")
    )
    tokens_lost = original_tokens - limit * docs_over_limit
    return exploded.groupBy(*by, limit).agg(
        docs_over_limit.alias("docs_cut"),
        tokens_lost.alias("tokens_lost"),
        (F.max("total_tokens") - tokens_lost).alias("truncated_tokens"),
    )
