"""Test that batch tokenization and hashing are consistent with per-text tokenization."""

from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from quillrank.llm.arrays import iter_bounded_slices
from quillrank.llm.words import split_terms, split_words
from tests.llm.brute_force import words_of

_TEXTS = st.lists(
    st.none()
    | st.text("aA \n\t\x00\x1c\xa0é", max_size=40)
    | st.text("ab", min_size=8, max_size=20)
)


def to_word_lists(words):
    flat_words = [
        words.data[start:stop] for start, stop in zip(words.starts, words.stops)
    ]
    return [flat_words[start:stop] for start, stop in pairwise(words.bounds)]


@settings(max_examples=200, deadline=None, database=None)
@given(_TEXTS)
def test_splits_on_ascii_whitespace_and_hashes_match_iff_words_match(texts):
    words = split_words(pa.array(["sliced off", *texts], pa.string())[1:])
    assert to_word_lists(words) == [words_of(text) for text in texts]
    flat_words = [word for word_list in to_word_lists(words) for word in word_list]
    assert (
        len(set(flat_words))
        == len(set(words.hashes))
        == len(set(zip(flat_words, words.hashes)))
    )


def test_terms_ignore_case_and_punctuation():
    texts = pa.array(["“ÉCOLE”—don't\xa0Stop!!", "…"])
    assert to_word_lists(split_terms(texts)) == [
        ["école".encode(), b"don", b"t", b"stop"],
        [],
    ]
    assert to_word_lists(split_terms(texts, keep_punctuation=True))[0][-2:] == [
        b"stop",
        b"!!",
    ]


def test_slices_cover_all_rows_and_exceed_limit_by_at_most_one_row():
    texts = pa.array(["x" * size for size in (3, 3, 50, 0, 4, 4, 4)])
    assert [
        (row_slice.start, row_slice.stop) for row_slice in iter_bounded_slices(texts, 8)
    ] == [(0, 3), (3, 6), (6, 7)]
