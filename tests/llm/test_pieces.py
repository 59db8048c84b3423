import struct
from collections import Counter
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from tokenizers import Tokenizer

from loanreach.llm.piece_model import SentencePieceModel, get_tokenizer_path
from loanreach.llm.pieces import decode_ids, encode_texts
from loanreach.llm.token_counts import (
    count_tokens,
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from loanreach.sources.scratch import literal_table, materialize
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_prose
from tests.support import assert_same_rows

# Ligatures, full-width and combining forms, unusual whitespace, and control and out-of-vocabulary characters.
FRAGMENTS = [
    *"aeTh.\n\t\x00\x01ﬁＡ①é́ 　​¨▁ｶﾞ한한\U0001f9a9ﷺ",
    " ",
    "    ",
    "the",
    "<s>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join) | st.text(),
    min_size=1,
    max_size=4,
)


@cache
def library(path: str) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=path)


def with_character_map(model_dir: Path, collapse_whitespace: bool) -> str:
    """Write a copy of the tokenizer model with NFKC normalisation and return its path.

    Appending the normaliser spec is enough, because a later protobuf field overrides an earlier one.
    """
    options = {
        "add_dummy_prefix": True,
        "escape_whitespaces": True,
        "remove_extra_whitespaces": collapse_whitespace,
    }
    spec = SentencePieceNormalizer(
        rule_name="nmt_nfkc", **options
    ).serialized_normalizer_spec()
    length_varint = bytes(
        [len(spec) & 0x7F | 0x80, len(spec) >> 7 & 0x7F | 0x80, len(spec) >> 14]
    )
    (model_dir / "mapped.model").write_bytes(
        Path(get_tokenizer_path()).read_bytes() + b"\x1a" + length_varint + spec
    )
    return str(model_dir / "mapped.model")


@pytest.fixture(scope="module", params=["identity", "mapped", "mapped and squeezed"])
def models(request, tmp_path_factory):
    model_dir = tmp_path_factory.mktemp("model")
    path = (
        get_tokenizer_path()
        if request.param == "identity"
        else with_character_map(model_dir, "squeezed" in request.param)
    )
    return SentencePieceModel(path), library(path)


@settings(max_examples=300, deadline=None)
@given(TEXTS)
def test_ids_and_spans_match_sentencepiece(models, texts):
    model, processor = models
    for text, (ids, offsets) in zip(texts, model.encode(pa.array(texts)), strict=True):
        expected = processor.encode_as_offset_mapping(text)
        char_offsets = [len(text.encode()[:offset].decode()) for offset in offsets]
        assert ids.tolist() == expected["ids"]
        assert list(zip(char_offsets, char_offsets[1:])) == expected["offsets"]


def test_spans_refer_to_text_before_normalisation(spark, tmp_path):
    text = "  ＴＨＥ   ﬁrst "
    row = encode_texts(
        make_documents_df(spark, [(1, text)]),
        with_character_map(tmp_path, True),
        decoded=True,
    ).first()
    spans = [
        text.encode()[start:end].decode()
        for start, end in zip(row.offsets, row.offsets[1:])
    ]
    assert (spans, row.decoded) == (["", "ＴＨＥ", "   ﬁrst", ""], "THE first")


def test_edge_case_encoding_and_decoding_match_sentencepiece(spark):
    processor = library(get_tokenizer_path())
    docs = make_documents_df(spark, EDGE_CASE_ROWS)
    expected = [
        (row[0], processor.encode(row[1] or "", add_bos=True, add_eos=True))
        for row in EDGE_CASE_ROWS
    ]
    packed = [
        (i, len(ids), struct.pack(f"<{len(ids)}I", *ids), processor.decode(ids))
        for i, ids in expected
    ]
    assert_same_rows(
        encode_texts(docs, packed=True, decoded=True).drop("offsets"), packed
    )
    assert_same_rows(
        decode_ids(encode_texts(docs)),
        [(row[0], (row[1] or "").replace("▁", " ")) for row in EDGE_CASE_ROWS],
    )


def test_invalid_ids_decode_to_null(spark):
    rows = [(1, None), (2, [5, None]), (3, [-1]), (4, [32_000]), (5, [])]
    decoded = decode_ids(literal_table(spark, rows, "doc_id long, ids array<long>"))
    assert_same_rows(decoded, [(1, None), (2, None), (3, None), (4, None), (5, "")])


def test_histogram_totals_quantiles_and_truncation(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *((i, generate_prose(i % 7, 1 + i % 5 * 900)) for i in range(41)),
    ]
    lengths = sorted(
        len(library(get_tokenizer_path()).encode(row[1] or "")) for row in rows
    )
    histogram = materialize(length_histogram(make_documents_df(spark, rows)))

    def make_histogram_row(length: int, n_docs: int) -> tuple:
        tail_lengths = [n for n in lengths if n >= length]
        cdf = sum(n <= length for n in lengths) / 50
        return (
            length,
            n_docs,
            len(tail_lengths),
            sum(tail_lengths),
            50,
            sum(lengths),
            cdf,
            sum(min(n, length) for n in lengths),
        )

    def make_truncation_row(limit: int) -> tuple:
        n_dropped_tokens = sum(max(n - limit, 0) for n in lengths)
        return (
            limit,
            sum(n > limit for n in lengths),
            n_dropped_tokens,
            sum(lengths) - n_dropped_tokens,
        )

    assert_same_rows(
        histogram, [make_histogram_row(*entry) for entry in Counter(lengths).items()]
    )
    limits = [0, 1, lengths[20], 4096, 10**10]
    assert_same_rows(
        truncated_totals(histogram, limits), map(make_truncation_row, limits)
    )
    quantiles = [
        (0.0, lengths[0]),
        (0.14, lengths[6]),
        (0.5, lengths[24]),
        (1.0, lengths[49]),
    ]
    assert_same_rows(
        length_quantiles(histogram, [probability for probability, _ in quantiles]),
        quantiles,
    )


def test_histograms_by_source(spark):
    rows = [
        (1, "a", None, "web"),
        (2, "a a a", None, "web"),
        (3, "a a", None, None),
        (4, None, None, None),
    ]
    histogram = length_histogram(make_documents_df(spark, rows), by=["source"])
    assert_same_rows(
        truncated_totals(histogram, [2], ["source"]),
        [("web", 2, 1, 1, 3), (None, 2, 0, 0, 2)],
    )


def test_counts_tokens_with_byte_level_tokenizer(spark):
    path = get_tokenizer_path("byte_bpe_50k.json")
    counts = count_tokens(
        make_documents_df(
            spark, [(1, generate_prose(1)), (2, None), (3, "<|endoftext|>")], 1
        ),
        path,
    )
    assert_same_rows(
        counts,
        [(1, len(Tokenizer.from_file(path).encode(generate_prose(1)))), (2, 0), (3, 7)],
    )
