"""Encode texts as token ids, using a tokenizer file from the ``tokenizers`` library."""

import os
import re
from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from tokenizers import Tokenizer, models, pre_tokenizers

ID_TYPE = np.dtype("<u4")

_WORDS_PER_CALL = 512

# The cache uses 61 MB. A key is a word's zero-padded bytes followed by its length.
_CACHED_WORDS = 1 << 20
_KEY_BYTES = 24
_IDS_PER_WORD = 9
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)

_SPACE = rb"[\t-\r ]"
# Bytes that cannot start a whitespace character: "!" and above, except the lead bytes of Unicode spaces.
_NON_SPACE = rb"[^\x00-\x20\xc2\xe1-\xe3]"
_IS_SPACE, _IS_SOLID, _IS_LETTER, _IS_STOP = (
    np.array([re.match(pattern, bytes([byte])) is not None for byte in range(256)])
    for pattern in (_SPACE, _NON_SPACE, rb"[A-Za-z]", rb"[.,;:!?]")
)


class Encoder:
    """Encodes texts as token ids, treating special token strings as ordinary text.

    A byte-level BPE never merges across the whitespace before a word, or between a letter and following punctuation.
    Texts are split at those boundaries and ids are cached per word, which is several times faster and gives the same
    ids. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str, cache_size: int = _CACHED_WORDS):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(self._tokenizer)
        self._cache = _WordCache(cache_size)

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if self._token_bytes is None:
            encoded = [
                item.ids
                for item in self._tokenizer.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            ]
            return np.concatenate(encoded).astype(ID_TYPE), np.array(
                [len(ids) for ids in encoded]
            )
        encoded = [text.encode() for text in texts]
        text_starts = np.cumsum([0, *map(len, encoded)])
        words, word_starts = _split_words(b"".join(encoded), text_starts)
        words = words.dictionary_encode()
        packed_ids = self._cache.ids_of(words.dictionary, self._encode_words).take(
            words.indices
        )
        id_starts = (
            np.frombuffer(packed_ids.buffers()[1], np.int64, len(packed_ids) + 1)
            // ID_TYPE.itemsize
        )
        ids = np.frombuffer(packed_ids.buffers()[2], ID_TYPE, id_starts[-1])
        return ids, np.diff(id_starts[np.searchsorted(word_starts, text_starts)])

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in batches and map the ids back to words by byte length.

        Words with their own leading space are appended to the preceding chunk.
        """
        codes, offsets = _get_bytes_and_offsets(words)
        data, starts = codes.tobytes(), offsets[:-1]
        is_chunk_start = ~(
            _IS_SPACE[codes[starts]]
            & _IS_SOLID[codes[starts + 1]]
            & (np.diff(offsets) > 1)
        )
        is_chunk_start[::_WORDS_PER_CALL] = True
        chunk_offsets = [*starts[is_chunk_start].tolist(), offsets[-1]]
        chunks = [data[start:end].decode() for start, end in pairwise(chunk_offsets)]
        id_list = []
        for start, end in pairwise(
            [*np.cumsum(is_chunk_start)[::_WORDS_PER_CALL] - 1, len(chunks)]
        ):
            (encoding,) = self._tokenizer.encode_batch_fast(
                [chunks[start:end]], is_pretokenized=True, add_special_tokens=False
            )
            id_list += encoding.ids
        ids = np.array(id_list, ID_TYPE)
        return ids, np.diff(
            np.searchsorted(np.cumsum(self._token_bytes[ids]), offsets, side="right")
        )


class _WordCache:
    """A fixed-size, direct-mapped cache of token ids for short words, with vectorised lookups.

    Each word hashes to one slot and evicts only that slot's entry. Lookups compare all of the word's bytes.
    """

    def __init__(self, n_slots: int):
        self._keys = np.zeros((n_slots, _KEY_BYTES // 8), np.uint64)
        self._ids = np.zeros((n_slots, _IDS_PER_WORD), ID_TYPE)
        self._counts = np.zeros(n_slots, np.uint8)

    def ids_of(
        self,
        words: pa.Array,
        encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
    ) -> pa.Array:
        """Return each word's ids as bytes. For cache misses, ``encode`` returns the flat ids and per-word counts."""
        keys, slots, fits_key = self._address(words)
        is_hit = (self._keys.take(slots, axis=0) == keys).all(axis=1)
        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)
        columns = np.arange(_IDS_PER_WORD)
        cached_counts = self._counts[slots[hits]]
        cached_ids = self._ids.take(slots[hits], axis=0)[
            columns < cached_counts[:, None]
        ]
        new_ids, new_counts = encode(words.take(misses))

        cacheable = np.flatnonzero(fits_key[misses] & (new_counts <= _IDS_PER_WORD))
        target_slots, first_idx = np.unique(slots[misses[cacheable]], return_index=True)
        insert_idx = cacheable[first_idx]
        self._keys[target_slots], self._counts[target_slots] = (
            keys[misses[insert_idx]],
            new_counts[insert_idx],
        )
        self._ids[target_slots] = new_ids.take(
            (np.cumsum(new_counts) - new_counts)[insert_idx, None] + columns,
            mode="clip",
        )

        offsets = (
            np.cumsum(np.concatenate([[0], cached_counts, new_counts]))
            * ID_TYPE.itemsize
        )
        result_idx = (
            np.where(is_hit, np.cumsum(is_hit), len(hits) + np.cumsum(~is_hit)) - 1
        )
        return _binary_array_from_offsets(
            np.concatenate([cached_ids, new_ids]), offsets
        ).take(result_idx)

    def _address(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's cache key and slot, and whether the whole word fits in the key."""
        codes, offsets = _get_bytes_and_offsets(words)
        lengths = np.minimum(np.diff(offsets), _KEY_BYTES).astype(np.uint8)
        keys = sliding_window_view(codes, _KEY_BYTES)[offsets[:-1]]
        keys *= np.arange(_KEY_BYTES, dtype=np.uint8) < lengths[:, None]
        keys[:, -1] = lengths
        keys = keys.view(np.uint64)
        hashes = np.zeros(len(words), np.uint64)
        for column in keys.T:
            hashes = (hashes ^ column) * _HASH_FACTOR
            hashes ^= hashes >> 32
        return keys, (hashes % len(self._keys)).astype(np.int64), lengths < _KEY_BYTES


def _get_bytes_and_offsets(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an unsliced array. The bytes are padded so a key can be read past the end."""
    offsets = np.frombuffer(words.buffers()[1], np.int64, len(words) + 1)
    return (
        np.pad(
            np.frombuffer(words.buffers()[2], np.uint8, offsets[-1]), (0, _KEY_BYTES)
        ),
        offsets,
    )


def _binary_array_from_offsets(
    data: bytes | np.ndarray, offsets: np.ndarray
) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return each token's byte length, indexed by id, or None if the tokenizer is not a plain byte-level BPE."""
    model = tokenizer.model
    pre_tokenizer = tokenizer.pre_tokenizer
    vocabulary = tokenizer.get_vocab()
    is_plain_bpe = (
        isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
        and all(byte in vocabulary for byte in pre_tokenizer.alphabet())
    )
    if not is_plain_bpe:
        return None
    sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    sizes[list(vocabulary.values())] = list(map(len, vocabulary))
    return sizes


def _split_words(data: bytes, text_starts: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    codes = np.frombuffer(data, np.uint8)
    is_boundary = np.zeros(len(codes) + 1, bool)
    is_boundary[1:-2] = _IS_SPACE[codes[1:-1]] & _IS_SOLID[codes[2:]]
    # A text's trailing whitespace does not start a new word.
    is_boundary[text_starts - 1] = False
    is_boundary[1:-1] |= _IS_LETTER[codes[:-1]] & _IS_STOP[codes[1:]]
    is_boundary[text_starts] = True
    starts = np.flatnonzero(is_boundary)
    return _binary_array_from_offsets(data, starts), starts
