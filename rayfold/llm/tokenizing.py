"""Encode text columns as token ids, using a vocabulary file from the `tokenizers` library."""

import json
import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from rayfold.llm.text_arrays import from_bytes, lengths_to_offsets, to_byte_buffer

# Capacity of each tokenizer's LRU cache of token ids, measured as the total bytes of the cached words.
MAX_CACHE_BYTES = 4 << 20

_WORDS_PER_LINE = 256

# Lookup tables for ASCII whitespace bytes and for the second-to-last byte of multibyte UTF-8 whitespace characters.
_IS_ASCII_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_MAY_BE_MULTIBYTE_SPACE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xC2])


class ColumnTokenizer:
    """Batch tokenizer that returns the same ids as `Tokenizer.encode` with `add_special_tokens=False`.

    Byte-level BPE never merges across the boundary between a word and the whitespace after it. Such vocabularies
    are encoded word by word through an LRU cache, which is many times faster. Others are encoded one text at a time.
    """

    def __init__(self, definition: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._recent = pa.schema(
            {"word": pa.large_binary(), "ids": pa.large_list(pa.uint32())}
        ).empty_table()
        self._token_bytes = None
        if _supports_wordwise_encoding(json.loads(definition)):
            vocabulary = self._tokenizer.get_vocab()
            self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
            self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the n + 1 offsets into them. `texts` must not contain nulls."""
        data, offsets = to_byte_buffer(texts)
        if self._token_bytes is None or not len(data):
            return self._encode_each(texts)
        is_boundary = _find_word_ends(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = from_bytes(data, boundaries).dictionary_encode()
        ids = self._recall_words(words.dictionary).take(words.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
        )

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        encodings = chain.from_iterable(
            encode([text.as_py()], add_special_tokens=False) for text in texts
        )
        ids = [np.array(encoding.ids, np.uint32) for encoding in encodings]
        return np.concatenate(ids), lengths_to_offsets(
            np.array([len(text_ids) for text_ids in ids])
        )

    def _recall_words(self, words: pa.Array) -> pa.LargeListArray:
        """Return token ids for distinct words, encoding cache misses and evicting the least recently used entries."""
        word_indices = pc.index_in(self._recent["word"], words)
        hits = word_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        id_chunks = self._recent["ids"].filter(word_indices.is_valid()).chunks
        if len(misses):
            id_chunks.append(self._encode_words(words.take(misses)))
        ids = pa.concat_arrays(id_chunks).take(
            np.argsort(np.concatenate([hits, misses]))
        )

        cache = pa.concat_tables(
            [
                pa.table({"word": words, "ids": ids}),
                self._recent.filter(word_indices.is_null()),
            ]
        )
        cumulative_bytes = pc.binary_length(cache["word"]).to_numpy().cumsum()
        self._recent = cache.slice(
            0, np.searchsorted(cumulative_bytes, MAX_CACHE_BYTES, "right")
        ).combine_chunks()
        return ids

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        """Encode words, concatenating them into lines where that preserves word boundaries, to reduce call overhead."""
        data, offsets = to_byte_buffer(words)
        is_line_start = ~_find_word_ends(data)[offsets]
        is_line_start[::_WORDS_PER_LINE] = True
        ids, _ = self._encode_each(
            from_bytes(data, offsets[is_line_start]).cast(pa.large_string())
        )
        return pa.LargeListArray.from_arrays(
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets), ids
        )


@lru_cache(maxsize=1)
def load_tokenizer(definition: str) -> ColumnTokenizer:
    """Build a tokenizer from the contents of a vocabulary file. The result is cached per process."""
    return ColumnTokenizer(definition)


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Return a mask over offsets 0 to `len(data)`, true where ASCII whitespace follows definite non-whitespace."""
    is_end = np.zeros(len(data) + 1, bool)
    is_end[1:-1] = _IS_ASCII_SPACE[data[1:]] & (data[:-1] > 0x20)
    is_end[2:-1] &= (data[1:-1] < 0x80) | ~_MAY_BE_MULTIBYTE_SPACE[data[:-2]]
    return is_end


def _supports_wordwise_encoding(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(map(_is_plain_token, definition.get("added_tokens", [])))
    )


def _is_plain_token(added_token: dict) -> bool:
    is_visible_ascii = all(
        "!" <= character <= "~" for character in added_token["content"]
    )
    return is_visible_ascii and not any(
        map(added_token.get, ("single_word", "lstrip", "rstrip"))
    )
