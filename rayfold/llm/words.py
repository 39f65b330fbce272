"""Tokenize batches of lowercase text into words, defined as runs of letters, marks and digits."""

import sys
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.functions import regexp_replace

from rayfold.llm.text_arrays import from_bytes, lengths_to_offsets, to_byte_buffer
from rayfold.runtime import create_local_df

SEPARATOR = r"[^ \p{L}\p{M}\p{N}]"


class Tokens(NamedTuple):
    """A tokenized batch: token byte offsets, the number of tokens before each text, and the token strings."""

    starts: np.ndarray
    ends: np.ndarray
    before_text: np.ndarray
    words: pa.Array


@dataclass(frozen=True)
class Alphabet:
    """A lookup table of word characters, indexed by Unicode code point."""

    in_word: np.ndarray

    @classmethod
    def of(cls, spark: SparkSession) -> "Alphabet":
        """Build the table by evaluating `SEPARATOR` in Spark.

        Python may use a different Unicode version than the JVM, and both must tokenize identically.
        """
        code_points = (
            np.arange(sys.maxunicode + 1, dtype="<u4")
            .tobytes()
            .decode("utf-32-le", "replace")
        )
        df = create_local_df(spark, [(code_points,)], "text string")
        (normalized,) = df.select(regexp_replace("text", SEPARATOR, " ")).first()
        return cls(_to_code_points(normalized) != ord(" "))

    def split(self, texts: pa.Array) -> Tokens:
        """Tokenize lowercase texts, each of which must end in a space."""
        data, offsets = to_byte_buffer(texts)
        in_word = (data >= ord("a")) & (data <= ord("z")) | (data >= ord("0")) & (
            data <= ord("9")
        )
        is_non_ascii = data >= 0x80
        code_points = _to_code_points(data[is_non_ascii].tobytes().decode())
        n_bytes = 2 + (code_points >= 0x800) + (code_points >= 0x10000)
        in_word[is_non_ascii] = np.repeat(self.in_word[code_points], n_bytes)

        boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
        starts, ends = boundaries[::2], boundaries[1::2]
        words = from_bytes(data[in_word], lengths_to_offsets(ends - starts)).cast(
            pa.string(), safe=False
        )
        return Tokens(starts, ends, np.searchsorted(starts, offsets), words)


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
