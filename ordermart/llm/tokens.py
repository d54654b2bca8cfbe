"""Tokenization with the ``tokenizers`` library, using a word-level cache to avoid re-encoding repeated words."""

import os
import string
import struct
from collections.abc import Iterator
from itertools import batched
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from ordermart.llm.arrays import to_byte_strings, flatten, unflatten
from ordermart.llm.tasks import Batches, kept_in_worker, iter_text_batches

TOKEN_DTYPE = np.dtype("<u4")

# About 90 MB per worker.
_WORD_CACHE_SIZE = 690_000
_MAX_CACHED_WORD_BYTES = 40
# Possible first bytes of a UTF-8 whitespace character: controls and space, U+0085 and U+00A0, U+1680 to U+3000.
_MAY_BE_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
# Sets of delimiters to split before, ordered from the finest splitting to no splitting.
_DELIMITER_CANDIDATES = (b" \n.,", b" ", b"")
_PROBE_TEXT = "It's one of the 1,234  cafés\n in   New York , and\t it is  \n\n  open.\nYes,sir... e.g.\n\nSo\nit is. "


class EncodedBatch(NamedTuple):
    """Concatenated token ids for a batch of documents, with the document offsets in ``bounds``."""

    doc_ids: np.ndarray
    ids: np.ndarray
    bounds: np.ndarray


class Vocabulary(NamedTuple):
    """A tokenizer's JSON ``definition``, serialized with each task, and the end-of-document token id."""

    definition: str
    end_id: int

    @classmethod
    def load(
        cls, file_name: str, end_id: int, directory: str | None = None
    ) -> "Vocabulary":
        """Load a tokenizer from ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        return cls(
            Path(directory or os.environ["TOKENIZER_DIR"], file_name).read_text(
                encoding="utf-8"
            ),
            end_id,
        )

    def encode(
        self, batches: Batches, chunk_bytes: int = 2 << 20
    ) -> Iterator[EncodedBatch]:
        """Encode whole texts in chunks of about ``chunk_bytes``, appending ``end_id`` but no other special tokens."""
        encoder = kept_in_worker(_Encoder, self.definition)
        for doc_ids, texts in iter_text_batches(batches, chunk_bytes):
            ids, offsets = encoder.encode(texts)
            yield EncodedBatch(
                doc_ids,
                np.insert(ids, offsets[1:], self.end_id),
                offsets + np.arange(len(offsets)),
            )
        pa.default_memory_pool().release_unused()


class _Encoder:
    """Encodes word by word, which matches whole-text encoding as long as no token spans a word boundary.

    This holds for common pre-tokenizers. If the two differ on a probe text, the encoder falls back to coarser
    splitting or no splitting.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[bytes, bytes] = {}
        # Whitespace before an added token is tokenized as trailing whitespace, so don't split there.
        added_first_bytes = [
            token.content.encode()[0]
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._opens_word = ~_MAY_BE_SPACE & ~np.isin(np.arange(256), added_first_bytes)
        for delimiters in _DELIMITER_CANDIDATES:
            self._cut_before = delimiters
            if (
                self.encode(pa.array([_PROBE_TEXT]))[0].tobytes()
                == self._ask([_PROBE_TEXT.encode()])[0]
            ):
                break

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = flatten(texts)
        word_offsets = self._cuts(data, text_offsets)
        words = unflatten(data, word_offsets).dictionary_encode()
        encoded_words = pa.array(
            self._look_up(to_byte_strings(words.dictionary)), pa.large_binary()
        )
        ids, id_offsets = flatten(encoded_words.take(words.indices))
        return (
            ids.view(TOKEN_DTYPE),
            id_offsets[np.searchsorted(word_offsets, text_offsets)]
            // TOKEN_DTYPE.itemsize,
        )

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets at which to split ``data`` into words.

        Splits fall between texts, before the last character of a whitespace run, and between a letter and punctuation.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        for delimiter in self._cut_before:
            positions = np.flatnonzero(data[1:-1] == delimiter) + 1
            if _MAY_BE_SPACE[delimiter]:
                is_boundary[positions] = self._opens_word[data[positions + 1]]
            else:
                is_boundary[positions] = _IS_LETTER[data[positions - 1]]
        # Don't split before a text's last byte, since the lookahead byte belongs to the next text.
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        encoded_words = list(map(self._known.get, words))
        for miss_indices in batched(
            (i for i, ids in enumerate(encoded_words) if ids is None), 128
        ):
            uncached_words = [words[i] for i in miss_indices]
            cache_has_capacity = len(self._known) < _WORD_CACHE_SIZE
            for i, word, ids in zip(
                miss_indices, uncached_words, self._ask(uncached_words)
            ):
                encoded_words[i] = ids
                if cache_has_capacity and len(word) <= _MAX_CACHED_WORD_BYTES:
                    self._known[word] = ids
        return encoded_words

    def _ask(self, texts: list[bytes]) -> list[bytes]:
        decoded_texts = [text.decode(errors="replace") for text in texts]
        encodings = self._tokenizer.encode_batch_fast(
            decoded_texts, add_special_tokens=False
        )
        return [
            struct.pack(f"<{len(encoding)}I", *encoding.ids) for encoding in encodings
        ]
