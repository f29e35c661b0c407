import random

from hypothesis import given, settings
from hypothesis import strategies as st

from quillrank.llm import frames, line_dedup
from quillrank.llm.line_dedup import (
    Chunking,
    drop_repeated_lines,
    remove_repeated_lines,
)
from tests.llm.brute_force import filled_lines, deduplicated_lines
from tests.llm.samples import (
    collect_by_id,
    make_documents_df,
    build_corpus,
    random_sentence,
)
from tests.support.compare import assert_rows


def lines(seed, count):
    return [random_sentence((seed, i), 4) for i in range(count)]


def make_line_corpus():
    rng = random.Random(2)
    licence = lines("licence", 30)
    texts = [
        lines(i, rng.randrange(6)) + licence + lines(-i, rng.randrange(4))
        for i in range(1, 25)
    ]
    texts += [
        [*lines(f"solo {i}", 3), "One common line", *lines(f"rest {i}", 3)]
        for i in range(9)
    ]
    texts += [
        ["again"] * 41,
        ["", "a", " ", "", "b", ""],
        ["a", " ", "", "b"],
        ["single"],
        ["single"],
    ]
    texts += [lines("long", 30_000) * 2]
    return build_corpus(["\n".join(text) for text in texts])


DOCS = make_line_corpus()


def chunk_contents(text):
    return [text[start:stop] for start, stop, _, _ in Chunking().chunks(text)]


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.sampled_from(["", " ", "a", "b", "c\r", "é"])))
def test_chunks_cover_each_line_once_and_have_at_least_two_lines(input_lines):
    text = "\n".join(input_lines)
    chunks = [filled_lines(chunk.decode()) for chunk in chunk_contents(text.encode())]
    assert all(len(chunk) >= 2 for chunk in chunks)
    assert [line for chunk in chunks for line in chunk] == filled_lines(text) or len(
        filled_lines(text)
    ) == 1


def test_prepending_lines_does_not_change_later_chunks():
    original = chunk_contents("\n".join(lines("block", 200)).encode())
    for n_inserted in range(1, 8):
        assert (
            chunk_contents(
                "\n".join(lines("top", n_inserted) + lines("block", 200)).encode()
            )[-55:]
            == original[-55:]
        )


def assert_matches_brute_force(spark):
    results = collect_by_id(
        remove_repeated_lines(make_documents_df(spark, DOCS)), "text", "n_lines_removed"
    )
    assert {
        doc_id: filled_lines(text) for doc_id, (text, _) in results.items()
    } == deduplicated_lines(DOCS, Chunking().chunks)
    for doc_id, (text, n_removed) in results.items():
        assert n_removed == len(filled_lines(DOCS[doc_id])) - len(filled_lines(text))
        assert n_removed or text == DOCS[doc_id]
    return [line for text, _ in results.values() for line in filled_lines(text)]


def test_deduplicates_shared_blocks_but_not_single_lines(spark):
    remaining_lines = assert_matches_brute_force(spark)
    assert (
        remaining_lines.count(lines("licence", 30)[15]),
        remaining_lines.count("One common line"),
    ) == (1, 9)


def test_fully_removes_short_duplicate_blocks_regardless_of_context(spark):
    texts, expected = [], []
    for length in range(2, 7):
        block = lines(f"block {length}", length)
        for i in range(16):
            prefix = lines(f"above {length} {i}", i % 4)
            suffix = lines(f"below {length} {i}", i // 4)
            texts.append(prefix + block + suffix)
            expected.append((prefix + suffix, length) if i else (texts[-1], 0))
    texts += [["a", "b", "c", "a", "b", "d"], ["thrice"] * 3, ["often"] * 7]
    expected += [(["a", "b", "c", "d"], 2), (["thrice"] * 3, 0), (["often"] * 2, 5)]
    docs_df = make_documents_df(spark, enumerate(map("\n".join, texts)))
    results = collect_by_id(remove_repeated_lines(docs_df), "text", "n_lines_removed")
    assert results == {
        doc_id: ("\n".join(remaining), n_removed)
        for doc_id, (remaining, n_removed) in enumerate(expected)
    }


def test_compares_chunk_bytes_on_hash_collision(spark, monkeypatch):
    hash_chunks = line_dedup._hash_chunks

    def hash_with_collisions(batch, chunking):
        columns = list(hash_chunks(batch, chunking))
        return columns and [
            *columns[:2],
            [value % 3 for value in columns[2]],
            *columns[3:],
        ]

    monkeypatch.setattr(line_dedup, "_hash_chunks", hash_with_collisions)
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 0)
    assert_matches_brute_force(spark)


def test_drops_docs_emptied_by_dedup_but_keeps_duplicate_rows_and_empty_inputs(spark):
    text = "\n".join(lines("copy", 7))
    expected = [(1, text), (1, text), (None, text), (3, ""), (4, None), (2, "other")]
    docs_df = make_documents_df(spark, [*expected, (2, text), (5, f"{text}\n")])
    deduplicated_df = drop_repeated_lines(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows(deduplicated_df.select("doc_id", "text"), expected)
