"""Executor-side SentencePiece model: normalisation with source offset tracking, followed by tokenisation."""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from loanreach.llm.arrays import RaggedArray, sizes_to_offsets

DEFAULT_MODEL = "piece_bpe_32k.model"

# The meta symbol that SentencePiece uses to escape spaces.
SPACE_SIGN = "▁".encode()

# Protobuf field numbers in the model file, and the enum values for BPE models and user-defined pieces.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_PIECE_TEXT, _PIECE_KIND = 1, 3
_MODEL_KIND, _SPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP, _DUMMY_PREFIX, _SQUEEZE_SPACES, _ESCAPE_SPACES = 2, 3, 4, 5
_BPE, _USER_DEFINED = 2, 4

# Appending these bytes to a serialised model clears its character map and disables the three whitespace options.
_NO_NORMALISATION = bytes([0x1A, 8, 0x12, 0, 0x18, 0, 0x20, 0, 0x28, 0])

# Larger batches have a lower ratio of distinct words, so they benefit more from deduplication.
ENCODING_BATCH_BYTES = 1 << 20


def get_tokenizer_path(name: str = DEFAULT_MODEL) -> str:
    """Return the path of a tokenizer file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _parse_protobuf_fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into values by field number: varints as integers, everything else as bytes."""
    fields, pos = {}, 0

    def read_varint() -> int:
        nonlocal pos
        pos += 1
        return (
            message[pos - 1]
            if message[pos - 1] < 0x80
            else message[pos - 1] & 0x7F | read_varint() << 7
        )

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        value = read_varint() if wire_type in (0, 2) else {1: 8, 5: 4}[wire_type]
        if wire_type:
            value, pos = message[pos : pos + value], pos + value
        fields.setdefault(field_number, []).append(value)
    return fields


class Normaliser:
    """Normalises text using a model's precompiled character map (a double-array trie) and whitespace options."""

    def __init__(self, spec: bytes):
        fields = {
            number: values[-1]
            for number, values in _parse_protobuf_fields(spec).items()
        }
        self.dummy_prefix = fields.get(_DUMMY_PREFIX, 1)
        self.squeeze_spaces = fields.get(_SQUEEZE_SPACES, 1)
        self.space = SPACE_SIGN if fields.get(_ESCAPE_SPACES, 1) else b" "
        charmap = fields.get(_CHARACTER_MAP, b"")
        trie_end = 4 + int.from_bytes(charmap[:4], "little")
        self.units = np.frombuffer(charmap[4:trie_end], "<u4").astype(np.int64)
        self.jumps = (self.units >> 10) << ((self.units & 0x200) >> 6)
        self.replacements = np.frombuffer(charmap[trie_end:], np.uint8)
        self.replacement_ends = np.flatnonzero(self.replacements == 0)

    def __call__(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalised text and each output byte's offset in ``text``, plus a final end offset."""
        data, offsets, content_start = self._rewrite(np.frombuffer(text, np.uint8))
        if content_start == len(text):
            return b"", np.zeros(1, np.int32)
        if self.squeeze_spaces:
            keep_mask = ~self._surplus_spaces(data, offsets)
            data = data[keep_mask]
            offsets = offsets[keep_mask]
        if self.dummy_prefix:
            data = np.append(np.uint8(0x20), data)
            offsets = np.append(np.int32(content_start), offsets)
        normalised = data.tobytes().replace(b" ", self.space)
        offsets = np.append(
            np.repeat(offsets, 1 + (len(self.space) - 1) * (data == 0x20)),
            np.int32(len(text)),
        )
        end = len(normalised)
        while self.squeeze_spaces and normalised.endswith(self.space, 0, end):
            end -= len(self.space)
        return normalised[:end], offsets[: end + 1]

    def _rewrite(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """Apply the character map and return the new bytes, their source offsets and the content's start offset."""
        is_char_start = data & 0xC0 != 0x80
        if not len(self.units):
            offsets = np.maximum.accumulate(
                np.arange(len(data), dtype=np.int32) * is_char_start
            )
            return (
                data,
                offsets,
                (
                    len(data) - len(data.tobytes().lstrip(b" "))
                    if self.squeeze_spaces
                    else 0
                ),
            )
        starts = np.flatnonzero(is_char_start).astype(np.int32)
        char_lengths = np.diff(starts, append=len(data))
        match_lengths, repl_offsets = self._longest_matches(data, starts)
        # Skip start positions that fall inside an earlier multi-character match.
        is_active = np.ones(len(starts), bool)
        for index in np.flatnonzero(match_lengths > char_lengths):
            if is_active[index]:
                is_active[
                    index
                    + 1 : np.searchsorted(starts, starts[index] + match_lengths[index])
                ] = False
        repl_lengths = (
            self.replacement_ends[np.searchsorted(self.replacement_ends, repl_offsets)]
            - repl_offsets
        )
        sizes = np.where(match_lengths > 0, repl_lengths, char_lengths)[is_active]
        buffer_offsets = np.where(match_lengths > 0, len(data) + repl_offsets, starts)[
            is_active
        ]
        starts = starts[is_active]
        buffer = np.append(data, self.replacements)
        segments = RaggedArray(
            np.repeat(buffer_offsets, sizes), sizes_to_offsets(sizes)
        )
        content_starts = (
            starts[(sizes != 1) | (buffer[buffer_offsets] != 0x20)]
            if self.squeeze_spaces
            else starts
        )
        return (
            buffer[segments.values + segments.positions()],
            segments.spread(starts),
            content_starts.min(initial=len(data)),
        )

    def _longest_matches(
        self, data: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the longest trie match's length (0 if none) and replacement offset, vectorised over ``starts``."""
        match_lengths, repl_offsets = np.zeros((2, len(starts)), np.int32)
        active = np.arange(len(starts))
        node = np.full(len(starts), self.jumps[0])
        depth = 0
        padded = np.append(data, np.uint8(0))
        while len(active):
            byte = padded[starts[active] + depth]
            node, depth = node ^ byte, depth + 1
            has_transition = (byte > 0) & (self.units[node] & 0x800000FF == byte)
            active = active[has_transition]
            node = node[has_transition]
            is_terminal = self.units[node] & 0x100 > 0
            node = node ^ self.jumps[node]
            match_lengths[active[is_terminal]] = depth
            repl_offsets[active[is_terminal]] = (
                self.units[node[is_terminal]] & 0x7FFFFFFF
            )
        return match_lengths, repl_offsets

    @staticmethod
    def _surplus_spaces(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Flag leading spaces, and spaces from a later source character than the first space in their run."""
        index = np.arange(len(data))
        run_start = np.minimum(
            np.maximum.accumulate(np.where(data == 0x20, 0, index + 1)), index
        )
        return (data == 0x20) & ((run_start == 0) | (offsets != offsets[run_start]))


class SentencePieceModel:
    """Wraps the sentencepiece library's merges to produce the same token ids along with their source spans."""

    def __init__(self, path: str):
        model_proto = Path(path).read_bytes()
        fields = _parse_protobuf_fields(model_proto)
        trainer_spec = _parse_protobuf_fields(b"".join(fields[_TRAINER]))
        pieces = [_parse_protobuf_fields(piece) for piece in fields[_PIECES]]
        self.normalise = Normaliser(b"".join(fields.get(_NORMALISER, [])))
        has_protected_symbols = len(self.normalise.units) and any(
            p.get(_PIECE_KIND) == [_USER_DEFINED] for p in pieces
        )
        if has_protected_symbols or trainer_spec.get(_SPACE_AS_SUFFIX, [0])[-1]:
            raise ValueError(
                "Models that end words with the space, or shield symbols from their map, don't fit"
            )
        self.processor = SentencePieceProcessor(model_proto=model_proto)
        self.segmenter = SentencePieceProcessor(
            model_proto=model_proto + _NO_NORMALISATION
        )
        # Byte-fallback pieces have names like <0x0A> but represent a single byte.
        piece_texts = [
            b"?" if self.processor.is_byte(i) else piece[_PIECE_TEXT][0]
            for i, piece in enumerate(pieces)
        ]
        self.widths = np.array([len(text) for text in piece_texts], np.int32)
        # BPE never merges across a byte pair that occurs in no piece, so it is safe to split the text there.
        self.joinable = np.full(
            (256, 256), trainer_spec.get(_MODEL_KIND, [0])[-1] != _BPE
        )
        self.joinable[:, 0x80:0xC0] = True
        vocabulary = RaggedArray.of_bytes(pa.array(piece_texts))
        non_initial = np.flatnonzero(vocabulary.positions())
        self.joinable[
            vocabulary.values[non_initial - 1], vocabulary.values[non_initial]
        ] = True

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's token ids and source byte offsets (the start of each token, then the end of the last)."""
        normalised, alignments = zip(
            *map(self.normalise, texts.cast(pa.large_binary()).to_pylist()), strict=True
        )
        pieces = self._segment(
            RaggedArray.of_bytes(pa.array(normalised, pa.large_binary()))
        )
        unk_id = self.processor.unk_id()
        for text, alignment, ids in zip(
            normalised,
            alignments,
            np.split(pieces.values, pieces.offsets[1:-1]),
            strict=True,
        ):
            piece_lengths = self.widths[ids]
            if unk_id in ids:
                # One unknown token covers a run of characters that may span words, so re-encode the whole text.
                ids = np.array(self.segmenter.encode(text), np.int32)
                piece_lengths = [
                    len(piece.encode())
                    for piece in self.segmenter.encode(text.decode(), out_type=str)
                ]
            yield ids, alignment[sizes_to_offsets(piece_lengths)]

    def _segment(self, texts: RaggedArray) -> RaggedArray:
        """Tokenise normalised texts by splitting them into words and encoding each distinct word once."""
        is_boundary = np.ones(len(texts.values) + 1, bool)
        is_boundary[1:-1] = ~self.joinable[texts.values[:-1], texts.values[1:]]
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(texts.values)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        encoded_words = self.segmenter.encode(
            words.dictionary.to_numpy(zero_copy_only=False).tolist(), num_threads=1
        )
        ids = RaggedArray.of_lists(
            pa.array(encoded_words, pa.list_(pa.int32())).take(words.indices)
        )
        return RaggedArray(
            ids.values, ids.offsets[np.searchsorted(boundaries, texts.offsets)]
        )

    def decode(self, ids: np.ndarray) -> str:
        return self.processor.decode(ids.tolist()) if len(ids) else ""
