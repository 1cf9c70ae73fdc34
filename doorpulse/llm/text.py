"""Words and their hashes for many texts at once, as numpy arrays inside a task.

Tasks work through their batches in slices, so their memory follows the longest text and not the batch.
"""

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from enum import IntEnum

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

SLICE_BYTES = 1 << 18

_HASH_BASE = 0x9E3779B97F4A7C15


class CharClass(IntEnum):
    """What a character is. Those from ``LOWER`` on make up words."""

    SPACE = 0
    NEWLINE = 1
    PUNCTUATION = 2
    SYMBOL = 3
    LOWER = 4
    UPPER = 5
    DIGIT = 6
    # Kana, ideographs, currency signs and emoji, each of which is a word of its own.
    SIGN = 7


def _classify_char(character: str) -> CharClass:
    category = unicodedata.category(character)
    if (
        category == "Sc"
        or ord(character) > 0xFFFF
        or (category[0] == "L" and 0x3040 <= ord(character) <= 0x9FFF)
    ):
        return CharClass.SIGN
    if category[0] in "LM":
        return CharClass.UPPER if category in ("Lu", "Lt") else CharClass.LOWER
    if category[0] == "N":
        return CharClass.DIGIT
    if character.isspace():
        return CharClass.NEWLINE if character == "\n" else CharClass.SPACE
    return (
        CharClass.PUNCTUATION
        if character in ".,;:?!'\"-()‘’“”«»–—、。「」"
        else CharClass.SYMBOL
    )


# By code point. The last entry stands for all that lie beyond the basic plane.
_CHAR_CLASSES = np.array(
    [_classify_char(chr(code)) for code in range(0x10001)], np.uint8
)
_TO_LOWER = np.array(
    [ord(chr(code).lower()[0]) - code for code in range(0x10001)], np.int32
)


class Words:
    """The words of some texts: runs of letters and digits, compared without case.

    The texts are laid end to end, each followed by a line break. ``codes`` and ``kinds`` describe those characters
    and ``text_starts`` says where each text begins. ``starts``, ``ends``, ``hashes`` and ``text`` have one entry
    per word, and the words of text ``i`` are those from ``bounds[i]`` up to ``bounds[i + 1]``.
    """

    def __init__(self, texts: Sequence[str]):
        self.codes = np.frombuffer(
            "\n".join([*texts, ""]).encode("utf-32-le"), np.uint32
        ).astype(np.int64)
        self.kinds = _CHAR_CLASSES.take(self.codes, mode="clip")
        self.text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])

        in_word = self.kinds >= CharClass.LOWER.value
        in_run = in_word & (self.kinds != CharClass.SIGN.value)
        joined = np.concatenate([[False], in_run[:-1] & in_run[1:], [False]])
        self.starts = np.flatnonzero(in_word & ~joined[:-1])
        self.ends = np.flatnonzero(in_word & ~joined[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.bounds))

        lowered = (self.codes + _TO_LOWER.take(self.codes, mode="clip")).view(np.uint64)
        self._powers = _powers(len(lowered) + 1)
        self._sums = np.zeros(len(lowered) + 1, np.uint64)
        np.cumsum(
            np.multiply(lowered, self._powers[:-1], out=lowered), out=self._sums[1:]
        )
        self.hashes = self.hash_spans(self.starts, self.ends)

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the lower-cased characters of each span, the same wherever they stand."""
        size = len(self.codes)
        shifted = (self._sums[ends] - self._sums[starts]) * self._powers[size - starts]
        return mix64(shifted * np.uint64(pow(_HASH_BASE, -size, 1 << 64)))


def _powers(count: int) -> np.ndarray:
    """The first powers of the hash base. An outer product is several times faster than one running product."""
    low = np.cumprod(np.array([1] + [_HASH_BASE] * 255, np.uint64))
    high = np.cumprod(
        np.array([1] + [pow(_HASH_BASE, 256, 1 << 64)] * (count // 256), np.uint64)
    )
    return np.outer(high, low).ravel()[:count]


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one, with the finaliser of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def ngram_hashes(
    hashes: np.ndarray, text: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """The first position and the hash of every run of ``length`` words that lies within one text."""
    count = max(len(hashes) - length + 1, 0)
    grams = np.full(count, length, np.uint64)
    for step in range(length):
        grams *= np.uint64(_HASH_BASE)
        grams += hashes[step : step + count]
    firsts = np.flatnonzero(text[:count] == text[length - 1 : length - 1 + count])
    return firsts, mix64(grams[firsts])


def span_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of the words from each start up to its end, the same wherever they stand."""
    size = len(hashes)
    powers = _powers(size + 1)
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(hashes * powers[:-1], out=sums[1:])
    return mix64(
        (sums[ends] - sums[starts])
        * powers[size - starts]
        * np.uint64(pow(_HASH_BASE, -size, 1 << 64))
    )


def runs(sizes: np.ndarray, limit: int) -> list[slice]:
    """Cut items into consecutive runs, each of which holds less than ``limit`` without its last item."""
    before = np.cumsum(sizes, dtype=np.int64) - sizes
    cuts = np.flatnonzero(np.diff(before // limit, prepend=-1)).tolist()
    return [slice(start, end) for start, end in zip(cuts, [*cuts[1:], len(sizes)])]


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of several ranges, one range after the other."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def to_binary_array(data: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
    """Cut the bytes of ``data`` into consecutive strings of the given sizes."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(np.ascontiguousarray(data).ravel()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def iter_text_slices(
    texts: pa.Array, limit: int = SLICE_BYTES
) -> Iterator[tuple[slice, list[str]]]:
    """The rows and texts of slices of about ``limit`` bytes. Null is empty, and invalid UTF-8 is replaced."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"")
    for rows in runs(pc.binary_length(encoded).to_numpy() + 1, limit):
        yield rows, [
            text.decode(errors="replace") for text in encoded[rows].to_pylist()
        ]


def map_texts(
    text: Column, compute: Callable[[list[str]], pa.Array], result_type: DataType | str
) -> Column:
    """The column that ``compute`` gives, with one value for each text of a slice."""

    def over_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.concat_arrays(
                [compute(texts) for _, texts in iter_text_slices(batch)]
            )

    return F.arrow_udf(over_slices, result_type)(text.cast("string"))
