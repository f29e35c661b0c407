import random

import pytest

from quillrank.llm import frames
from quillrank.llm.substring_dedup import remove_repeated_passages
from tests.llm.brute_force import duplicate_word_positions, words_of
from tests.llm.samples import (
    collect_by_id,
    make_documents_df,
    build_corpus,
    random_words,
    replace_words,
    random_sentence,
)
from tests.support.compare import assert_rows


def assert_matches_brute_force(spark, docs, min_words, anchor_words):
    result_df = remove_repeated_passages(
        make_documents_df(spark, docs), min_words, anchor_words
    )
    actual = collect_by_id(result_df, "text", "n_words", "n_removed", "spans")
    expected = duplicate_word_positions(docs, min_words)
    assert actual.keys() == docs.keys() and any(expected.values())
    for doc_id, (text, n_words, n_removed, spans) in actual.items():
        words, removed_positions = words_of(docs[doc_id]), expected[doc_id]
        assert (n_words, n_removed) == (len(words), len(removed_positions))
        assert words_of(text) == [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        assert [
            pos for span in spans for pos in range(span["start"], span["stop"])
        ] == sorted(removed_positions)
        assert all(span["stop"] not in removed_positions for span in spans)


def test_passages_near_length_threshold(spark):
    passage = random_words("passage", 200)
    long_passage = random_words("long", 40_000)
    texts = [
        random_words(size, 20)
        + random_words(f"cut{size}", size)
        + random_words(-size, 9)
        for size in (49, 50, 51)
    ]
    texts += [random_words(f"cut{size}", size) for size in (49, 50, 51)]
    texts += [
        random_words(i, i) + passage[i : 120 + 2 * i] + random_words(i % 3, 30)
        for i in range(30)
    ]
    texts += [replace_words(passage, [70, 140], i % 2) for i in range(4)]
    texts += [
        ["ho"] * 300,
        ["ho"] * 50,
        ["ho", "hum"] * 80,
        ["hum", "ho"] * 30,
        random_words("twice", 60) * 2,
    ]
    texts += [long_passage, replace_words(long_passage, range(0, 40_000, 777))]
    rng = random.Random(0)
    mixed_whitespace_texts = [
        "".join(word + rng.choice([" ", " ", "\n", "\t "]) for word in words)
        for words in texts
    ]
    assert_matches_brute_force(spark, build_corpus(mixed_whitespace_texts), 50, 16)


@pytest.mark.parametrize(("min_words", "anchor_words"), [(9, 1), (9, 4), (9, 9)])
def test_two_word_vocabulary_with_frequently_shared_anchors(
    spark, monkeypatch, min_words, anchor_words
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 0)
    rng = random.Random(anchor_words)
    texts = [" ".join(rng.choices("aA", k=rng.randrange(40))) for _ in range(60)]
    assert_matches_brute_force(spark, build_corpus(texts), min_words, anchor_words)


def test_handles_duplicate_rows_null_ids_and_surrounding_whitespace(spark):
    text = random_sentence("passage", 55)
    rows = [
        (1, text),
        (1, text),
        (None, text),
        (2, f"Title\n\n{text}\nend"),
        (2, f"Title\n\n{text}\nend"),
        (2, " x "),
    ]
    expected = [
        (1, text),
        (1, text),
        (None, text),
        (2, "Title\n\nend"),
        (2, "Title\n\nend"),
        (2, " x "),
    ]
    assert_rows(
        remove_repeated_passages(make_documents_df(spark, rows)).select(
            "doc_id", "text"
        ),
        expected,
    )
