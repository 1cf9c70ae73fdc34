import numpy as np
import pyarrow as pa

from doorpulse.llm.text import Words, ngram_hashes, runs, iter_text_slices


def tokenize_texts(texts):
    words, joined = Words(texts), "\n".join(texts)
    tokens = [joined[start:end] for start, end in zip(words.starts, words.ends)]
    return [tokens[start:end] for start, end in zip(words.bounds, words.bounds[1:])]


def test_tokenizes_alphanumeric_runs_and_single_symbols():
    assert tokenize_texts(["It's 5€, Élan_2", "", " .", "開く🙂ok"]) == [
        ["It", "s", "5", "€", "Élan", "2"],
        [],
        [],
        ["開", "く", "🙂", "ok"],
    ]


def test_word_hash_ignores_case_and_context():
    first = Words(["été x " * 300 + "tail"])
    second = Words(["other words", "ÉTÉ Tail"])
    assert len(set(first.hashes)) == 3
    assert second.hashes[2:].tolist() == first.hashes[[0, -1]].tolist()


def test_ngrams_respect_word_order_and_text_boundaries():
    words = Words(["a b a", "b", "a b"])
    starts, hashes = ngram_hashes(words.hashes, words.text, 2)
    assert starts.tolist() == [0, 1, 4] and hashes[0] == hashes[2] != hashes[1]
    assert len(ngram_hashes(words.hashes, words.text, 9)[0]) == 0


def test_slices_cover_all_rows_and_replace_invalid_utf8():
    # The last text is deliberately not UTF-8.
    texts = pa.array([b"abc", None, b"x" * 50, b"\xffz"]).view(pa.string())
    assert [text_slice for _, text_slice in iter_text_slices(texts, 10)] == [
        ["abc", "", "x" * 50],
        ["\ufffdz"],
    ]
    assert runs(np.array([], int), 10) == []
