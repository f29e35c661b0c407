import random

import numpy as np
import pyarrow as pa
import pytest

from quillrank.llm import frames, near_dedup
from quillrank.llm.arrays import lengths_to_bounds
from quillrank.llm.components import find_connected_components
from quillrank.llm.near_dedup import drop_near_duplicates, near_duplicates
from quillrank.llm.set_sketch import (
    Banding,
    JointLikelihood,
    merge_sketches,
    sketch_sets,
)
from quillrank.llm.shingles import Similarity
from quillrank.workspace import derive_session
from tests.llm.brute_force import near_groups, shingle_set
from tests.llm.samples import (
    collect_by_id,
    make_documents_df,
    build_corpus,
    random_words,
    replace_words,
    random_sentence,
)
from tests.support.compare import assert_rows

RESULT = ("n_shingles", "component_id", "kept")


def make_sketches(sets):
    return sketch_sets(
        np.concatenate(sets).astype(np.uint64),
        lengths_to_bounds([len(elements) for elements in sets]),
    )


def overlapping_sketches(size_a, size_b, shared, n_pairs=400):
    starts = np.arange(n_pairs) * 10**6
    return (
        make_sketches([np.arange(start, start + size_a) for start in starts]),
        make_sketches(
            [
                np.arange(start + size_a - shared, start + size_a - shared + size_b)
                for start in starts
            ]
        ),
    )


def make_edge_case_texts():
    rng = random.Random(4)
    base = random_words("base", 120)
    boilerplate = random_words("notice", 60)
    around_threshold = [
        replace_words(base, rng.sample(range(120), rng.randint(1, 4)), i)
        for i in range(60)
    ]
    chain = [
        random_words("chain", 400)[start : start + 100] for start in range(0, 300, 12)
    ]
    with_boilerplate = [
        boilerplate + random_words(i, rng.randint(5, 30)) for i in range(40)
    ]
    at_threshold = [
        random_words("edge", 34),
        random_words("edge", 44),
        random_words("under", 33),
        random_words("under", 44),
    ]
    very_long = [
        random_words("long", 30_000),
        replace_words(random_words("long", 30_000), range(0, 30_000, 90)),
    ]
    texts = [
        " ".join(words)
        for words in around_threshold
        + chain
        + with_boilerplate
        + at_threshold
        + very_long
    ]
    short_texts = [
        "A b\tC",
        "a B  c\n",
        "a b c d",
        "é",
        "É",
        "ho " * 9,
        "ho " * 5,
        "ho " * 4,
    ]
    return texts + [random_sentence("hot")] * 50 + short_texts


DOCS = build_corpus(make_edge_case_texts())


def test_merged_sketches_equal_sketch_of_union():
    subsets = [np.arange(1), np.arange(40), np.arange(30, 5000), np.arange(0)]
    merged = np.zeros_like(make_sketches(subsets)[0])
    for sketch in make_sketches(subsets):
        merged = merge_sketches(merged, sketch)
    assert np.array_equal(merged, make_sketches([np.arange(5000)])[0])


@pytest.mark.parametrize(
    ("size_a", "size_b", "shared"),
    [(3, 4, 3), (70, 70, 60), (100, 300, 100), (500, 500, 0)],
)
def test_likelihood_estimate_is_unbiased_and_at_least_as_precise_as_minhash(
    size_a, size_b, shared
):
    jaccard, (left, right) = shared / (size_a + size_b - shared), overlapping_sketches(
        size_a, size_b, shared
    )
    estimates = JointLikelihood.of(
        left, right, np.full(400, size_a), np.full(400, size_b)
    ).estimate()
    assert abs(estimates.mean() - jaccard) < 0.005
    assert estimates.std() < 1.1 * np.sqrt(jaccard * (1 - jaccard) / 256) + 0.002


def test_candidate_filters_accept_pairs_at_threshold_and_reject_dissimilar_pairs():
    banding = Banding.for_threshold(0.75, 1e-6)
    sizes = np.full(400, 70)
    left, right = overlapping_sketches(70, 70, 60)
    assert (
        (banding.values(left) == banding.values(right)).sum(axis=1) >= banding.quorum
    ).all()
    assert JointLikelihood.of(left, right, sizes, sizes).may_reach(0.75, 1e-6).all()
    assert (
        not JointLikelihood.of(*overlapping_sketches(70, 70, 40), sizes, sizes)
        .may_reach(0.75, 1e-6)
        .any()
    )


def test_hashed_shingle_counts_match_brute_force():
    _, bounds = Similarity().hashed_shingles(pa.array(DOCS.values(), pa.string()))
    assert np.diff(bounds).tolist() == [
        len(shingle_set(text)) for text in DOCS.values()
    ]


def test_near_duplicate_groups_match_brute_force(spark):
    assert collect_by_id(
        near_duplicates(make_documents_df(spark, DOCS)), *RESULT
    ) == near_groups(DOCS)


def test_small_block_and_batch_sizes_do_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 0)
    session = derive_session(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 37}
    )
    assert collect_by_id(
        near_duplicates(make_documents_df(session, DOCS), block_shingles=6000), *RESULT
    ) == near_groups(DOCS)


def test_custom_shingle_size_and_threshold(spark):
    result_df = near_duplicates(
        make_documents_df(spark, DOCS), Similarity(shingle_words=2, threshold=0.5)
    )
    assert collect_by_id(result_df, *RESULT) == near_groups(DOCS, percent=50, width=2)


def test_large_clusters_and_shared_boilerplate_avoid_cross_block_comparisons(
    spark, monkeypatch
):
    base = random_words("hot", 150)
    boilerplate = random_words("notice", 100)
    row_counts = []
    original_across_blocks = near_dedup._across_blocks

    def spy_across_blocks(*args):
        cross_block_df = original_across_blocks(*args)
        row_counts.append(cross_block_df.count())
        return cross_block_df

    monkeypatch.setattr(near_dedup, "_across_blocks", spy_across_blocks)
    texts = [replace_words(base, [i % 150], i) for i in range(1000)]
    texts += [boilerplate + random_words(i, 22 + i % 30) for i in range(700)]
    result_df = near_duplicates(
        make_documents_df(spark, enumerate(map(" ".join, texts)))
    )
    assert collect_by_id(result_df, "component_id") == {
        doc_id: doc_id * (doc_id >= 1000) for doc_id in range(1700)
    }
    assert row_counts == [0]


def test_handles_duplicate_rows_and_null_ids(spark):
    text = random_sentence("a", 60)
    other_text = random_sentence("b", 60)
    docs_df = make_documents_df(
        spark,
        [
            (1, text),
            (1, text),
            (2, f"{text} more"),
            (2, other_text),
            (3, other_text),
            (None, text),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(deduplicated_df.select("doc_id"), [(1,), (1,), (None,)])


def test_connected_components_of_shuffled_chain_and_star(spark):
    chain_nodes = random.Random(1).sample(range(100), 100)
    edges = [(max(pair), min(pair)) for pair in zip(chain_nodes, chain_nodes[1:])] + [
        (999, leaf) for leaf in range(900, 950)
    ]
    expected = [(node, 0) for node in range(1, 100)] + [
        (node, 900) for node in [*range(901, 950), 999]
    ]
    assert_rows(
        find_connected_components(spark.createDataFrame(edges, ["node", "parent"])),
        expected,
    )
