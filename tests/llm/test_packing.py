import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import product
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from doorpulse.llm import queries
from doorpulse.llm.cutting_stock import (
    find_best_patterns,
    plan_patterns,
    solve_relaxation,
)
from doorpulse.llm.packing import assemble_sequences, pack_documents
from doorpulse.llm.tokens import Encoder
from tests.comparing import collect_rows
from tests.llm import made_up

TOKENIZER_FILE = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


def load(path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return (
        Encoder(Path(path).read_text()),
        lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids,
    )


ENCODER, plain_ids = load(TOKENIZER_FILE)


def get_validated_sequence_lengths(chunks, capacity):
    """Assert that every sequence is contiguous and within capacity, and return the sequence lengths."""
    lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == lengths[chunk["sequence_id"]] and chunk["length"] > 0
        lengths[chunk["sequence_id"]] += chunk["length"]
    assert (
        sorted(lengths) == list(range(len(lengths)))
        and max(lengths.values()) <= capacity
    )
    return list(lengths.values())


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.text(" \n\t\r\x1f\x85\u00a0\u2003\u3000aAsté'.,!19—漢🙂", max_size=25),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    token_ids, token_counts = ENCODER.encode(texts)
    assert [
        part.tolist() for part in np.split(token_ids, np.cumsum(token_counts)[:-1])
    ] == list(map(plain_ids, texts))


def test_many_rare_words_do_not_evict_entire_encoder_cache(monkeypatch):
    # Synthetic vocabulary.
    words = [
        " " + "".join(letters)
        for letters in product("abcdefghijklmnopqrstuvwxyz", repeat=4)
    ]
    encoder = load(TOKENIZER_FILE)[0]
    common_text = "".join(words[:2000])
    encoder.encode([common_text])
    encoder.encode(["".join(words[2000:])])

    tokenizer_spy = Mock(wraps=encoder._tokenizer)
    monkeypatch.setattr(encoder, "_tokenizer", tokenizer_spy)
    assert encoder.encode([common_text])[0].tolist() == plain_ids(common_text)
    reencoded_chars = sum(
        len(part)
        for call in tokenizer_spy.encode_batch_fast.call_args_list
        for part in call.args[0][0]
    )
    assert reencoded_chars < len(common_text) / 2


@pytest.mark.parametrize("cached_words", [1, 7, 1000])
def test_encoder_handles_cache_collisions_and_shared_prefixes(cached_words):
    encoder = Encoder(Path(TOKENIZER_FILE).read_text(), cached_words)
    # Synthetic words, both shorter and longer than the maximum cacheable length.
    words = [
        " " + letter * n + suffix
        for letter in "aé\0"
        for n in range(30)
        for suffix in ("", "b", "\0")
    ]
    for text in ["", *words, "".join(words), *words, "".join(words)]:
        assert encoder.encode([text])[0].tolist() == plain_ids(text)


def test_encoder_handles_other_tokenizers_and_special_token_literals():
    encoder, reference_encode = load(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    assert encoder.encode(["Two  Words", ""])[0].tolist() == reference_encode(
        "Two  Words"
    )
    assert 50256 not in ENCODER.encode(["a <|endoftext|>"])[0]


def test_knapsack_finds_highest_value_pattern():
    widths = np.array([3, 4, 7, 9])
    rng = np.random.default_rng(0)
    patterns = np.array(
        [counts for counts in product(range(8), repeat=4) if counts @ widths <= 23]
    )
    for prices in rng.normal(widths, 3, (30, 4)):
        (best,) = find_best_patterns(widths, prices, 23, 1)
        assert best @ widths <= 23 and best @ prices == pytest.approx(
            (patterns @ prices).max()
        )


def test_lp_relaxation_matches_textbook_optimum():
    widths = np.array([14, 31, 36, 45])
    demand = np.array([211, 395, 610, 97])
    patterns, amounts = solve_relaxation(widths, demand, 100)
    assert amounts.sum() == pytest.approx(
        452.25
    ) and amounts @ patterns == pytest.approx(demand)


def test_plan_outperforms_first_fit_decreasing():
    # First-fit decreasing needs 1,100 sequences for this input.
    assert (
        sum(
            pattern.sequences
            for pattern in plan_patterns({51: 600, 27: 600, 26: 600, 23: 1200}, 100)
        )
        == 900
    )


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.dictionaries(
        st.integers(1, 2048), st.integers(1, 10) | st.integers(1, 10**11), max_size=40
    )
)
def test_plan_assigns_every_chunk_exactly_once(histogram):
    assigned_counts = Counter()
    for chunk_counts, n_sequences in plan_patterns(histogram, 2048):
        assert (
            n_sequences > 0
            and sum(length * count for length, count in chunk_counts.items()) <= 2048
        )
        assigned_counts.update(
            {length: count * n_sequences for length, count in chunk_counts.items()}
        )
    assert assigned_counts == histogram


@pytest.mark.parametrize("limits", [{}, {"broadcast_bytes": 480}])
def test_documents_round_trip_through_packed_sequences(spark, limit, limits):
    limit(**limits)
    rng = random.Random(0)
    texts = [
        None,
        "",
        made_up.generate_prose(rng, 20_000),
        *(made_up.generate_prose(rng, rng.randint(1, 90)) for _ in range(300)),
    ]
    packed_df = pack_documents(
        made_up.documents(spark, texts), TOKENIZER_FILE, capacity=100
    )
    chunks = collect_rows(packed_df)
    sequences = collect_rows(assemble_sequences(packed_df, capacity=100, pad_id=7))
    tokens_by_sequence = {
        row["sequence_id"]: np.frombuffer(row["ids"], "<u4").tolist()
        for row in sequences
    }

    restored = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk["start"]):
        assert chunk["start"] == len(restored[chunk["doc_id"]])
        restored[chunk["doc_id"]] += tokens_by_sequence[chunk["sequence_id"]][
            chunk["offset"] :
        ][: chunk["length"]]
    assert restored == {
        doc_id: [*plain_ids(text), 1] for doc_id, text in enumerate(texts)
    }
    assert np.mean(get_validated_sequence_lengths(chunks, 100)) > 99
    for row in sequences:
        assert tokens_by_sequence[row["sequence_id"]][row["length"] :] == [7] * (
            100 - row["length"]
        ) * (row["length"].bit_count() > 1)


def test_poorly_fitting_duplicates_are_split_instead_of_padded(spark):
    text = " the" * 59
    chunks = collect_rows(
        pack_documents(
            made_up.documents(spark, [text] * 50, [None, 1] * 25),
            TOKENIZER_FILE,
            capacity=100,
        )
    )
    assert get_validated_sequence_lengths(chunks, 100) == [100] * 30
    expected = np.array([*plain_ids(text), 1], "<u4")
    assert all(
        chunk["ids"] == expected[chunk["start"] :][: chunk["length"]].tobytes()
        for chunk in chunks
    )


def test_empty_input_produces_no_sequences(spark):
    assert assemble_sequences(
        pack_documents(made_up.documents(spark, []), TOKENIZER_FILE)
    ).isEmpty()


def test_query_packs_every_token_once_with_little_padding_and_few_splits(spark, tables):
    tokens_by_doc = {
        row["doc_id"]: [*plain_ids(row["text"]), 1]
        for row in made_up.run_sql(tables, "SELECT * FROM documents")
    }
    chunks = collect_rows(queries.sequence_packing(spark, tables))
    packed_counts = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk["start"]):
        token_ids = tokens_by_doc[chunk["doc_id"]]
        assert (chunk["start"], chunk["doc_tokens"]) == (
            packed_counts[chunk["doc_id"]],
            len(token_ids),
        )
        assert chunk["ids_crc32"] == zlib.crc32(
            np.array(token_ids[chunk["start"] :][: chunk["length"]], "<u4")
        )
        packed_counts[chunk["doc_id"]] += chunk["length"]
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert np.mean(get_validated_sequence_lengths(chunks, 2048)) > 0.995 * 2048
    assert len(chunks) <= 1.01 * sum(
        -(-len(token_ids) // 2048) for token_ids in tokens_by_doc.values()
    )
