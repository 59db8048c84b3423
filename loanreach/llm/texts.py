"""Utilities for applying vectorized functions to text in size-bounded batches, and for hashing words and shingles."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanreach.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    mix64,
    sizes_to_offsets,
    hash_spans,
)

# Words are delimited by ASCII whitespace.
SPACE = r"\x20\x09-\x0D"
WORD = f"[^{SPACE}]+"

# Intermediate arrays are many times larger than the text, so cap the batch size. A longer text gets its own batch.
BATCH_BYTES = 1 << 19
# Minimum size counted per row, since some intermediate arrays have a fixed size per text.
MIN_ROW_BYTES = 1024

# Spark sends Arrow batches of up to 64 MB, and the JVM and Python each hold several copies. Text operators
# lower this limit unless the session sets it explicitly. It does not affect results.
TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
TRANSFER_BYTES = "6m"


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit(""))).alias(column)


def slice_batch(
    batch: pa.RecordBatch, max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices of the batch, bounded by total ``text`` size. Individual texts are never split."""
    offsets = sizes_to_offsets(
        np.maximum(pc.binary_length(batch["text"]).to_numpy(), MIN_ROW_BYTES)
    )
    start = 0
    while start < batch.num_rows:
        end = max(
            np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1, start + 1
        )
        yield batch[start:end]
        start = end


def flat_map_texts(
    docs: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str | StructType,
    keep_cols: Sequence[str] = (),
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to bounded batches of ``keep_cols`` and ``text``. It returns columns with any number of rows."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_batch(batch, batch_bytes):
                yield pa.record_batch(list(func(chunk)), schema=arrow_schema)
            pa.default_memory_pool().release_unused()

    conf = docs.sparkSession.conf
    conf.set(TRANSFER_SETTING, conf.get(TRANSFER_SETTING, TRANSFER_BYTES))
    return docs.select(*keep_cols, text_or_empty()).mapInArrow(
        process_batches, spark_schema
    )


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.Array], Sequence],
    schema: str,
    keep_cols: Sequence[str] = ("doc_id",),
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Return ``keep_cols`` for every row, followed by the columns ``func`` computes from its text."""

    def append_columns(batch: pa.RecordBatch) -> list:
        return [*batch.columns[:-1], *func(batch["text"])]

    output_schema = StructType(
        [*docs.select(*keep_cols).schema, *StructType.fromDDL(schema)]
    )
    return flat_map_texts(docs, append_columns, output_schema, keep_cols, batch_bytes)


def hash_words(texts: pa.Array) -> RaggedArray:
    """Return 64-bit hashes of each text's words, in order, after ASCII lowercasing."""
    data = RaggedArray.of_bytes(pc.ascii_lower(texts))
    starts, ends = data.holding(
        (data.values != 0x20) & ((data.values < 0x09) | (data.values > 0x0D))
    ).runs()
    return starts.holding(hash_spans(data.values, starts.values, ends))


def hash_shingles(words: RaggedArray, width: int) -> RaggedArray:
    """Hash each text's shingles of ``width`` words, in order. Shorter texts yield one, or none if they have no words."""
    position = words.positions()
    remaining = words.spread(words.sizes) - position
    combined = words.values
    for step in range(1, width):
        combined = combined * GOLDEN_RATIO_64 + np.roll(words.values, -step) * (
            remaining > step
        )
    return words.holding(mix64(combined)).where((remaining >= width) | (position == 0))
