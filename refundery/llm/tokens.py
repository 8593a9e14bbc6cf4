"""Tokenization of full texts using a vocabulary file from the `tokenizers` library."""

import os
import string
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from tokenizers import Tokenizer

from refundery.llm.batches import (
    ASCII_SPACE,
    SegmentRewriter,
    TextFunction,
    build_byte_mask,
    split_segments,
    to_flat_bytes,
    from_flat_bytes,
    map_texts,
    sizes_to_offsets,
    iter_slices,
)

# Token ids are serialized as little-endian uint32, in one binary value per text.
ID_TYPE = np.dtype("<u4")

_ENCODE_BATCH_BYTES = 64 << 10

_IS_SPACE = build_byte_mask(ASCII_SPACE)
_IS_LETTER = build_byte_mask(string.ascii_letters.encode())
# UTF-8 leading bytes of control characters and all Unicode whitespace.
_MAY_BE_SPACE = build_byte_mask([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])

# All triples of these fragments are used to check whether a tokenizer merges across `_cuts` boundaries.
_PROBE_PARTS = (
    "a",
    "Zé",
    "7",
    "'s",
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    ".",
    "?!",
    "_",
    "-",
    "\u00a0",
    "\u0301",
    "語",
)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON definition, which is serialized with tasks, and the end-of-document token id."""

    definition: str
    end_id: int

    @classmethod
    def load(
        cls, file_name: str, end_id: int, folder: str | None = None
    ) -> "Vocabulary":
        """Load a tokenizer file from `folder`, defaulting to the `TOKENIZER_DIR` environment variable."""
        return cls(
            Path(folder or os.environ["TOKENIZER_DIR"], file_name).read_text(
                encoding="utf-8"
            ),
            end_id,
        )

    def greatest_id(self) -> int:
        return max(
            self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values()
        )

    def encode(self, text: Column | str) -> Column:
        """Encode a full text as token ids, adding no special tokens except `end_id`. Null is treated as empty."""
        return map_texts(text, "binary", self.encoder)

    def encoder(self) -> TextFunction:
        """Return the equivalent of `encode` as a batch function for use inside a task."""
        encode = _get_encoder(self.definition)
        end_bytes = np.array([self.end_id], ID_TYPE).tobytes()
        return lambda texts: pc.binary_join_element_wise(encode(texts), end_bytes, b"")


class _Encoder:
    """Produces the same ids as the tokenizer at a fraction of the cost by caching frequent words.

    Caching requires a tokenizer that splits at every `_cuts` boundary. Otherwise, texts are encoded whole.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._ends_word = build_byte_mask(
            set(string.punctuation.encode()) - set("".join(self._added).encode())
        )
        self._rewrite = (
            SegmentRewriter(self._encode_each, 40 << 20)
            if self._splits_at_cuts()
            else None
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        return (
            self._rewrite(texts, self._cuts(texts))
            if self._rewrite
            else self._encode_each(texts)
        )

    def _cuts(self, texts: pa.Array) -> np.ndarray:
        """Find word boundaries: the last whitespace byte before non-whitespace, and punctuation after a letter."""
        data, offsets = to_flat_bytes(texts)
        is_space = _IS_SPACE.take(data)
        # Trailing whitespace is not a word boundary, because the next byte belongs to another text.
        is_space[offsets[offsets > 0] - 1] = False
        spaces = np.flatnonzero(is_space)
        punctuation = np.flatnonzero(self._ends_word.take(data))
        return np.concatenate(
            [
                spaces[~_MAY_BE_SPACE[data[spaces + 1]]],
                punctuation[_IS_LETTER[data[punctuation - 1]]],
            ]
        )

    def _splits_at_cuts(self) -> bool:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        probe = pa.array(
            [
                "".join(chain(*product(_PROBE_PARTS, repeat=3)))
                + " a ".join([*self._added, ""])
            ]
        )
        segments, _ = split_segments(probe, self._cuts(probe))

        def pre_tokenize(texts: pa.Array) -> list[str]:
            normalized = map(
                normalizer.normalize_str if normalizer else str,
                texts.cast(pa.string()).to_pylist(),
            )
            return [
                word
                for text in normalized
                for word, _ in pre_tokenizer.pre_tokenize_str(text)
            ]

        ids_match = np.array_equal(
            to_flat_bytes(self._encode_each(segments))[0],
            to_flat_bytes(self._encode_each(probe))[0],
        )
        return (
            pre_tokenizer is not None
            and ids_match
            and pre_tokenize(segments) == pre_tokenize(probe)
        )

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        chunks = [pa.array([], pa.binary())]
        for rows in iter_slices(
            pc.binary_length(texts).to_numpy(), _ENCODE_BATCH_BYTES
        ):
            strings = texts[rows].cast(pa.string()).to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            ids = [encoding.ids for encoding in encodings]
            offsets = (
                sizes_to_offsets(np.fromiter(map(len, ids), np.int64))
                * ID_TYPE.itemsize
            )
            chunks.append(
                from_flat_bytes(np.fromiter(chain.from_iterable(ids), ID_TYPE), offsets)
            )
        return pa.concat_arrays(chunks)


# Each worker process reuses its encoder and word cache across tasks.
_get_encoder = lru_cache(maxsize=1)(_Encoder)
