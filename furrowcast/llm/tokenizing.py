"""Tokenize text with a pretrained tiktoken, Hugging Face or SentencePiece vocabulary."""

import base64
import hashlib
from abc import ABC, abstractmethod
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property, partial
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column

from furrowcast.llm import batches
from furrowcast.llm.frames import text_or_empty

# Pre-tokenization pattern: byte-level tokenizers only merge bytes within a single match.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Equivalent pattern that consumes whitespace in chunks, so long runs don't overflow the regex stack.
_STRIDING_PATTERN = SPLIT_PATTERN.replace(
    r"\s+(?!\S)", r"(?:\s{256}(?=\s\s))*+\s+(?!\S)"
)
# Cannot occur within a word, since words are split at every space after a visible ASCII character.
_WORD_SEPARATOR = "! !"
_SLICE_BYTES = 6 << 20


@dataclass(frozen=True)
class Tokenizer(ABC):
    """Base class for tokenizers backed by the raw bytes of a vocabulary file."""

    vocabulary: bytes

    @staticmethod
    def from_file(path: str | Path) -> "Tokenizer":
        """Load a vocabulary file on the driver, which ships it to the executors.

        The extension determines the format: .tiktoken, .json (tokenizers) or .model (sentencepiece).
        """
        formats = {
            ".tiktoken": TiktokenTokenizer,
            ".json": JsonTokenizer,
            ".model": SentencePieceTokenizer,
        }
        if (suffix := Path(path).suffix) not in formats:
            raise ValueError(
                f"A vocabulary must end in one of {', '.join(formats)}, got {path}"
            )
        return formats[suffix](Path(path).read_bytes())

    @property
    @abstractmethod
    def n_ids(self) -> int:
        """The largest token ID in the vocabulary plus one."""

    @property
    def end_id(self) -> int:
        """The end-of-document token ID: the vocabulary's own if it has one, otherwise `n_ids`."""
        return self.n_ids

    @property
    def dtype(self) -> np.dtype:
        """The little-endian token type: uint16 if every ID fits, otherwise uint32."""
        return np.dtype("<u2" if max(self.n_ids - 1, self.end_id) < 1 << 16 else "<u4")

    @property
    def sha256(self) -> str:
        """A checksum that lets readers verify they are using the same vocabulary."""
        return hashlib.sha256(self.vocabulary).hexdigest()

    def token_bytes(self, text: Column) -> Column:
        """Encode the full text as token IDs followed by `end_id`, packed as `dtype`.

        Null text is treated as empty, and special token strings are encoded as ordinary text.
        """
        return batches.text_udf(self._encode, "binary", _SLICE_BYTES)(
            text_or_empty(text)
        )

    @abstractmethod
    def _encode(self, texts: pa.Array) -> pa.Array:
        """Encode a batch of texts in the format described by `token_bytes`."""

    def _packed(self, id_lists: Iterable[list[int]]) -> pa.Array:
        dtype, end_id = self.dtype, self.end_id
        packed = [np.array([*ids, end_id], dtype).tobytes() for ids in id_lists]
        return pa.array(packed, pa.binary())


@dataclass(frozen=True)
class JsonTokenizer(Tokenizer):
    """Tokenizer for Hugging Face `tokenizers` files. Ignores their truncation and padding settings."""

    end_token: str = "<|endoftext|>"

    @cached_property
    def n_ids(self) -> int:
        return max(self._load().get_vocab().values()) + 1

    @cached_property
    def end_id(self) -> int:
        return self._load().get_vocab().get(self.end_token, self.n_ids)

    def _load(self) -> Any:
        import tokenizers

        model = tokenizers.Tokenizer.from_buffer(self.vocabulary)
        model.no_truncation()
        model.no_padding()
        model.encode_special_tokens = True
        return model

    # Cache the model only on executors, since pickling it would lose `encode_special_tokens`.
    _model = cached_property(_load)

    def _encode(self, texts: pa.Array) -> pa.Array:
        encode = partial(self._model.encode, add_special_tokens=False)
        return self._packed(encode(text).ids for text in texts.to_pylist())


class SentencePieceTokenizer(Tokenizer):
    """Tokenizer backed by a SentencePiece model."""

    @cached_property
    def n_ids(self) -> int:
        return self._model.vocab_size()

    @cached_property
    def end_id(self) -> int:
        return self._model.eos_id() if self._model.eos_id() >= 0 else self.n_ids

    @cached_property
    def _model(self) -> Any:
        import sentencepiece

        return sentencepiece.SentencePieceProcessor(model_proto=self.vocabulary)

    def _encode(self, texts: pa.Array) -> pa.Array:
        return self._packed(map(self._model.encode, texts.to_pylist()))


class TiktokenTokenizer(Tokenizer):
    """Byte-level BPE tokenizer for .tiktoken vocabularies. Encoding is lossless."""

    @cached_property
    def n_ids(self) -> int:
        return max(map(int, self.vocabulary.split()[1::2])) + 1

    def ranks(self) -> dict[bytes, int]:
        """Return a mapping from token bytes to token ID."""
        fields = self.vocabulary.split()
        return dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "corpus",
            pat_str=_STRIDING_PATTERN,
            mergeable_ranks=self.ranks(),
            special_tokens={_WORD_SEPARATOR: self.end_id},
        )

    def _encode(self, texts: pa.Array) -> pa.Array:
        """Encode each distinct word once and reuse the result, since tokens never span words."""
        data, offsets = batches.byte_view(texts)
        boundaries = _word_boundaries(data, offsets)
        words = batches.to_binary_array(data, boundaries).dictionary_encode()
        distinct_words = pa.ListArray.from_arrays(
            [0, len(words.dictionary)], words.dictionary
        )
        joined = pc.binary_join(distinct_words, _WORD_SEPARATOR.encode())[0].as_py()
        delimited_text = joined.decode(errors="replace") + _WORD_SEPARATOR
        ids = self._encoding.encode_to_numpy(delimited_text, allowed_special="all")

        # Build a lookup table of token IDs per word, with an extra entry for the end-of-document token.
        is_separator = ids == self.end_id
        counts = np.append(np.diff(np.flatnonzero(is_separator), prepend=-1) - 1, 1)
        packed = np.append(ids[~is_separator], self.end_id).astype(self.dtype)
        lookup = batches.to_binary_array(
            packed, batches.counts_to_offsets(counts) * packed.itemsize
        )
        first_word_idx = np.searchsorted(boundaries, offsets)
        lookup_idx = np.insert(
            words.indices.to_numpy(), first_word_idx[1:], len(lookup) - 1
        )
        stream, entry_offsets = batches.byte_view(lookup.take(lookup_idx))
        return batches.to_binary_array(
            stream, entry_offsets[first_word_idx + np.arange(len(offsets))]
        )


def _word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return word boundary offsets: each text's start and end, and each space after visible ASCII."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        (data[1:] == ord(" ")) & (data[:-1] > ord(" ")) & (data[:-1] < 127)
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
