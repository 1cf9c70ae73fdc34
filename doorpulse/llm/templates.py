"""Normalise texts to templates, with typed placeholders for numbers, names and units, and extract sliding windows.

"Mary walks 3.5 km" and "Tom Lee walks twelve miles" both become NAME walks NUMBER UNIT. A name is any run of
capitalised words, excluding common sentence and question starters. A unit must be adjacent to a number.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from doorpulse.llm.text import (
    CharClass,
    Words,
    ngram_hashes,
    mix64,
    ranges,
    span_hashes,
)
from doorpulse.operators.spread.arrow import to_list_array, to_struct_array

NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
"""
# Length, area and volume; mass; time; speed, energy and temperature; currency and percentages.
UNIT_WORDS = """
    mm cm m km millimeter millimeters millimetre millimetres centimeter centimeters centimetre centimetres
    meter meters metre metres kilometer kilometers kilometre kilometres inch inches ft foot feet yard yards
    mi mile miles acre acres hectare hectares ml l liter liters litre litres cup cups pint pints gallon gallons
    mg g kg gram grams kilogram kilograms ton tons tonne tonnes oz ounce ounces lb lbs pound pounds
    ms s sec second seconds min minute minutes h hr hour hours day days week weeks month months year years
    mph kph joule joules calorie calories watt watts kw kwh volt volts amp amps degree degrees
    $ € £ ¥ dollar dollars cent cents euro euros yen rupee rupees percent
"""
# Words that are capitalised because they start a sentence.
SENTENCE_START_WORDS = """
    a an the this that these those each every all some there it he she they we you i his her their its
    what which who whom whose when where why how if is are was were do does did can could will would should
    in on at for from to of by with after before during and but or so then given suppose find calculate compute
"""
WINDOWS_TYPE = """array<struct<
    key long, first int, last int, start int, end int, slots array<struct<first int, last int, value long>>>>"""

_LITERAL, _NUMBER, _NAME, _UNIT = range(4)
_WORD_LISTS = Words([SENTENCE_START_WORDS, NUMBER_WORDS, UNIT_WORDS])
_LISTED_HASHES = _WORD_LISTS.hashes
_LISTED_TYPES = np.array([_LITERAL, _NUMBER, _UNIT], np.uint8)[_WORD_LISTS.text]


@dataclass(frozen=True)
class SymbolSequence:
    """Texts encoded as symbols, each covering the word indices ``first`` to ``last``, inclusive."""

    symbols: np.ndarray
    first: np.ndarray
    last: np.ndarray
    is_slot: np.ndarray


def to_literal_symbols(words: Words) -> SymbolSequence:
    """Encode every word as a literal. This still matches copies where case changes prevent name detection."""
    positions = np.arange(len(words.hashes))
    return SymbolSequence(
        words.hashes, positions, positions, np.zeros(len(positions), bool)
    )


def to_template_symbols(words: Words) -> SymbolSequence:
    types = _classify_words(words)
    pairs = np.flatnonzero((types[1:] == types[:-1]) & (types[1:] != _LITERAL))
    pairs = pairs[words.starts[pairs + 1] == words.ends[pairs] + 1]
    separators = words.codes[words.ends[pairs]]
    within_number = (types[pairs] == _NUMBER) & np.isin(separators, list(b".,/:"))
    is_continuation = np.zeros(len(types) + 1, bool)
    is_continuation[pairs[within_number | np.isin(separators, list(b" -"))] + 1] = True
    first = np.flatnonzero(~is_continuation[:-1])
    last = np.flatnonzero(~is_continuation[1:])
    is_slot = types[first] != _LITERAL
    placeholders = mix64(np.arange(4, dtype=np.uint64))
    return SymbolSequence(
        np.where(is_slot, placeholders[types[first]], words.hashes[first]),
        first,
        last,
        is_slot,
    )


def _classify_words(words: Words) -> np.ndarray:
    first_char_class = words.kinds[words.starts]
    types = np.zeros(len(first_char_class), np.uint8)
    types[first_char_class == CharClass.UPPER.value] = _NAME
    types[first_char_class == CharClass.DIGIT.value] = _NUMBER
    lookup_idx = (
        pc.index_in(words.hashes, pa.array(_LISTED_HASHES)).fill_null(-1).to_numpy()
    )
    types = np.where(lookup_idx < 0, types, _LISTED_TYPES[lookup_idx])
    same_text = words.text[1:] == words.text[:-1]
    adjacent_to_number = np.zeros(len(types), bool)
    adjacent_to_number[1:] = (types[:-1] == _NUMBER) & same_text
    adjacent_to_number[:-1] |= (
        (types[1:] == _NUMBER)
        & same_text
        & (first_char_class[:-1] == CharClass.SIGN.value)
    )
    types[(types == _UNIT) & ~adjacent_to_number] = _LITERAL
    return types


def windows(
    words: Words,
    lengths: Sequence[int],
    predicate: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None,
) -> pa.Array:
    """Return each text's literal and template windows for the given ``lengths``, as ``WINDOWS_TYPE``.

    ``predicate`` optionally filters the windows by key and size. ``first`` and ``last`` are word indices within the
    text, and ``start`` and ``end`` are code point offsets. ``slots`` holds the word range and value hash of each
    placeholder. Template windows without a placeholder are skipped because they duplicate literal windows.
    """
    text_indices, window_arrays = [], []
    for sequence, min_slots in (
        (to_literal_symbols(words), 0),
        (to_template_symbols(words), 1),
    ):
        text_idx = words.text[sequence.first]
        for length in lengths:
            for starts, sizes, keys in _generate_windows(
                sequence, text_idx, length, min_slots
            ):
                selected = (
                    np.flatnonzero(predicate(keys, sizes)) if predicate else slice(None)
                )
                text_indices.append(text_idx[starts[selected]])
                window_arrays.append(
                    _build_window_structs(
                        words,
                        sequence,
                        starts[selected],
                        sizes[selected],
                        keys[selected],
                    )
                )
    text_indices = np.concatenate(text_indices)
    sorted_windows = pa.concat_arrays(window_arrays).take(
        np.argsort(text_indices, kind="stable")
    )
    return to_list_array(
        sorted_windows, np.bincount(text_indices, minlength=len(words.bounds) - 1)
    )


def _generate_windows(
    sequence: SymbolSequence, text_idx: np.ndarray, length: int, min_slots: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield start indices, sizes and keys for the windows of ``length`` symbols, then for the extended windows.

    A window that is less than half literal would match any list of numbers or names, so it is extended until it has
    ``ceil(length / 2)`` literals. It is extended once forwards and once backwards, because an item may end on either
    side of it.
    """
    ngram_starts, keys = ngram_hashes(sequence.symbols, text_idx, length)
    literal_idx = np.flatnonzero(~sequence.is_slot)
    literals_before = np.append(0, np.cumsum(~sequence.is_slot))
    n_literals = literals_before[ngram_starts + length] - literals_before[ngram_starts]
    min_literals = (length + 1) // 2
    valid_idx = np.flatnonzero(
        (n_literals >= min_literals) & (length - n_literals >= min_slots)
    )
    yield ngram_starts[valid_idx], np.full(len(valid_idx), length), keys[valid_idx]

    starts_to_extend = ngram_starts[n_literals < min_literals]
    forward_starts = starts_to_extend[
        literals_before[starts_to_extend] + min_literals <= len(literal_idx)
    ]
    backward_ends = (
        starts_to_extend[literals_before[starts_to_extend + length] >= min_literals]
        + length
    )
    starts = np.concatenate(
        [forward_starts, literal_idx[literals_before[backward_ends] - min_literals]]
    )
    ends = np.concatenate(
        [
            literal_idx[literals_before[forward_starts] + min_literals - 1] + 1,
            backward_ends,
        ]
    )
    same_text = text_idx[starts] == text_idx[ends - 1]
    starts, ends = starts[same_text], ends[same_text]
    if len(starts):
        yield starts, ends - starts, span_hashes(sequence.symbols, starts, ends)


def _build_window_structs(
    words: Words,
    sequence: SymbolSequence,
    starts: np.ndarray,
    sizes: np.ndarray,
    keys: np.ndarray,
) -> pa.StructArray:
    def to_relative_index(word_idx: np.ndarray) -> np.ndarray:
        return (word_idx - words.bounds[words.text[word_idx]]).astype(np.int32)

    first = sequence.first[starts]
    last = sequence.last[starts + sizes - 1]
    text_offsets = words.text_starts[words.text[first]]
    symbol_idx = ranges(starts, sizes)
    window_idx = np.repeat(np.arange(len(starts)), sizes)
    is_slot = sequence.is_slot[symbol_idx]
    slot_first = sequence.first[symbol_idx[is_slot]]
    slot_last = sequence.last[symbol_idx[is_slot]]
    slot_hashes = words.hash_spans(words.starts[slot_first], words.ends[slot_last])
    slots = to_struct_array(
        first=to_relative_index(slot_first),
        last=to_relative_index(slot_last),
        value=slot_hashes.view(np.int64),
    )
    return to_struct_array(
        key=keys.view(np.int64),
        first=to_relative_index(first),
        last=to_relative_index(last),
        start=(words.starts[first] - text_offsets).astype(np.int32),
        end=(words.ends[last] - text_offsets).astype(np.int32),
        slots=to_list_array(
            slots, np.bincount(window_idx[is_slot], minlength=len(starts))
        ),
    )
