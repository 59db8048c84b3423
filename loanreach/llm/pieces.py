"""SentencePiece encoding and decoding, with token offsets into the original text.

Both run in a single pass without a shuffle. The model file is read once, on the driver.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, forall, lit, when

from loanreach.llm.arrays import RaggedArray, sizes_to_offsets
from loanreach.llm.piece_model import (
    ENCODING_BATCH_BYTES,
    SentencePieceModel,
    get_tokenizer_path,
)
from loanreach.llm.texts import map_texts


def encode_texts(
    docs: DataFrame,
    model_path: str | None = None,
    keep: Sequence[str] = ("doc_id",),
    *,
    add_special_tokens: bool = True,
    packed: bool = False,
    decoded: bool = False,
) -> DataFrame:
    """Tokenise each row and return the ``keep`` columns plus ``n_tokens``, ``ids`` and ``offsets``.

    Token ``i`` spans UTF-8 bytes ``offsets[i]`` to ``offsets[i + 1]`` of the text before normalisation. If one
    character produces several tokens, the last gets its span and the others get empty spans, as do the BOS and
    EOS tokens from ``add_special_tokens``. ``packed`` stores the ids as one binary value of little-endian 32-bit
    integers, the format training data loaders read. ``decoded`` adds a column with the decoded text.

    Null text is encoded as an empty string, producing only the special tokens. Null ids and duplicate rows get
    no special handling. Empty input returns an empty DataFrame.
    """
    model = SentencePieceModel(model_path or get_tokenizer_path())
    special_ids = [model.processor.bos_id(), model.processor.eos_id()]
    bos, eos = (
        np.array([token_id] if add_special_tokens and token_id >= 0 else [], np.int32)
        for token_id in special_ids
    )

    def to_list_array(rows: list[np.ndarray]) -> pa.ListArray:
        return RaggedArray(
            np.concatenate(rows), sizes_to_offsets([len(row) for row in rows])
        ).to_arrow()

    def encode_batch(texts: pa.Array) -> list:
        encoded = list(model.encode(texts))
        ids = [np.concatenate([bos, token_ids, eos]) for token_ids, _ in encoded]
        offsets = [
            np.concatenate(
                [bounds[: len(bos)], bounds, bounds[len(bounds) - len(eos) :]]
            )
            for _, bounds in encoded
        ]
        ids_column = (
            [row.astype("<u4").tobytes() for row in ids]
            if packed
            else to_list_array(ids)
        )
        columns = [[len(row) for row in ids], ids_column, to_list_array(offsets)]
        return [*columns, [model.decode(row) for row in ids]] if decoded else columns

    schema = (
        f"n_tokens long, ids {'binary' if packed else 'array<int>'}, offsets array<int>"
    )
    return map_texts(
        docs,
        encode_batch,
        schema + (", decoded string" if decoded else ""),
        keep,
        ENCODING_BATCH_BYTES,
    )


def decode_ids(encoded_df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode each row's ``ids`` to ``(doc_id, text)``. The text is null if ``ids`` is null or has an invalid id."""
    model = SentencePieceModel(model_path or get_tokenizer_path())
    vocab_size = model.processor.vocab_size()
    is_valid = forall("ids", lambda token_id: token_id.between(0, vocab_size - 1))
    ids_df = encoded_df.select(
        "doc_id", when(is_valid, col("ids").cast("array<int>")).alias("ids")
    )

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                model.decode(ids.values.to_numpy()) if ids.is_valid else None
                for ids in batch["ids"]
            ]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": pa.array(texts, pa.string())}
            )

    return ids_df.mapInArrow(
        decode_batches,
        ids_df.select("doc_id", lit(None).cast("string").alias("text")).schema,
    )
