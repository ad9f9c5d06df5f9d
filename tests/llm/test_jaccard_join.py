import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from changeflow.llm import queries
from changeflow.llm.arrays import lengths_to_offsets
from changeflow.llm.divide_skip import InvertedIndex
from changeflow.llm.jaccard_join import JaccardJoin
from tests.llm.corpora import (
    apply_random_edits,
    make_df,
    make_random_text,
    collect_sorted_rows,
    get_shingles,
    load_reference_sql,
)

TEXT = make_random_text(104, 1)
EDGE_CASE_ROWS = [
    (5, TEXT),
    (6, " ".join(TEXT.split()[:84])),
    (7, " ".join(TEXT.split()[21:])),
    *[(8, "Tiny  text")] * 2,
    (3, "tiny\tTEXT\n"),
    (3, "tiny text too"),
    (None, "tiny text"),
    (None, "has no id"),
    (9, None),
    (10, ""),
    (11, " \n"),
    (12, "É"),
    (13, "é"),
    (-2, "la " * 500),
    (2**40, "la " * 5),
    (14, make_random_text(40_000, 2)),
    (15, apply_random_edits(make_random_text(40_000, 2), 300, 3)),
]


def find_similar_pairs(rows, shingle_size=5, threshold_pct=80):
    shingles = [get_shingles(text, shingle_size) for _, text in rows]
    for i, j in combinations(range(len(rows)), 2):
        intersection = len(shingles[i] & shingles[j])
        union = len(shingles[i] | shingles[j])
        if intersection and 100 * intersection >= threshold_pct * union:
            yield i, j, intersection / union


def brute_force_clusters(rows, shingle_size=5, threshold_pct=80):
    clusters = [{i} for i in range(len(rows))]
    for i, j, _ in find_similar_pairs(rows, shingle_size, threshold_pct):
        if clusters[i] is not clusters[j]:
            for member in (merged := clusters[i] | clusters[j]):
                clusters[member] = merged
    for (doc_id, text), cluster in zip(rows, clusters, strict=True):
        min_doc_id = min(
            (rows[i][0] for i in cluster if rows[i][0] is not None), default=None
        )
        yield doc_id, len(get_shingles(text, shingle_size)), min_doc_id, len(cluster)


def make_near_duplicate_rows():
    """Build a chain of overlapping texts, variants of one text, and texts with a common prefix."""
    words = make_random_text(400, 4).split()
    texts = [TEXT]
    texts += [
        " ".join(words[start : start + 100]) for start in [*range(0, 150, 9), 200, 205]
    ]
    texts += [apply_random_edits(TEXT, 1 + n % 4, n) for n in range(120)]
    texts += [
        f"{make_random_text(90, 5)} {make_random_text(n, n + 100)}"
        for n in range(5, 30)
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


@settings(deadline=None, database=None)
@given(
    st.lists(st.sets(st.integers(0, 15), min_size=1), min_size=2, max_size=25),
    st.data(),
)
def test_divide_skip_returns_exactly_the_candidates_meeting_overlap_threshold(
    sets, data
):
    query = sets.pop()
    threshold = data.draw(st.integers(1, 8))
    candidate_mask = bytearray(data.draw(st.booleans()) for _ in sets)
    tokens = np.array([token for members in sets for token in members])
    index = InvertedIndex(
        tokens, lengths_to_offsets([len(members) for members in sets])
    )
    overlaps = [
        (n, len(query & members)) for n, members in enumerate(sets) if candidate_mask[n]
    ]
    expected = [(n, overlap) for n, overlap in overlaps if overlap >= threshold]
    assert list(index.search(np.array([*query]), threshold, candidate_mask)) == expected


def test_handles_edge_cases_and_threshold_boundary(spark):
    actual = collect_sorted_rows(JaccardJoin().groups(make_df(spark, EDGE_CASE_ROWS)))
    assert actual == collect_sorted_rows(brute_force_clusters(EDGE_CASE_ROWS))
    assert {(6, 80, 5, 2), (7, 79, 7, 1)} <= set(actual)


def test_clusters_match_brute_force_across_shards(spark):
    rows = make_near_duplicate_rows()
    actual_df = JaccardJoin(shard_shingles=1_000).groups(make_df(spark, rows))
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        brute_force_clusters(rows)
    )


def test_clusters_match_brute_force_with_small_vocabulary(spark):
    rng = random.Random(1)
    rows = [
        (n, " ".join(rng.sample("abcdefghijklmnop", rng.randint(2, 9))))
        for n in range(200)
    ]
    actual_df = JaccardJoin(1, 70, shard_shingles=600).groups(make_df(spark, rows))
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        brute_force_clusters(rows, 1, 70)
    )


def test_links_returns_all_similar_pairs_with_exact_duplicates_collapsed(spark):
    rows = make_near_duplicate_rows()
    actual_df = JaccardJoin(shard_shingles=3_000).links(
        make_df(spark, [*rows, (999, rows[4][1])])
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        [*find_similar_pairs(rows), (4, 999, 1.0)]
    )


def test_deduplicate_keeps_one_row_per_cluster_and_preserves_columns(spark):
    actual_df = JaccardJoin().deduplicate(make_df(spark, EDGE_CASE_ROWS))
    dropped_ids = (6, 8, 15, 2**40)
    expected_df = make_df(
        spark,
        [
            r
            for r in EDGE_CASE_ROWS
            if r[0] not in dropped_ids and r != (None, "tiny text")
        ],
    )
    assert (actual_df.columns, collect_sorted_rows(actual_df)) == (
        expected_df.columns,
        collect_sorted_rows(expected_df),
    )


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin().groups(make_df(spark, [])).collect() == []


def test_report_matches_reference_sql(spark, data_dir, corpus_sql):
    expected = corpus_sql(data_dir, load_reference_sql("near_duplicate_groups"))
    assert collect_sorted_rows(
        queries.near_duplicate_groups(spark, data_dir)
    ) == collect_sorted_rows(expected)
