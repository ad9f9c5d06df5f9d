from collections import Counter
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from changeflow.llm import queries
from changeflow.llm.arrays import lengths_to_offsets
from changeflow.llm.repeats import remove_repeats
from changeflow.llm.run_length_index import RunLengthIndex
from tests.llm.corpora import (
    apply_random_edits,
    make_df,
    make_random_text,
    collect_sorted_rows,
    load_reference_sql,
)


def build_index(strings):
    data = np.frombuffer(b"".join(strings), np.uint8)
    return RunLengthIndex.build(
        data, lengths_to_offsets([len(string) for string in strings])
    )


def brute_force_remove_repeats(rows, min_length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        t[i : i + min_length] for _, t in texts for i in range(len(t) - min_length + 1)
    )
    for doc_id, text in texts:
        repeat_mask = np.zeros(len(text), bool)
        for i in range(len(text) - min_length + 1):
            repeat_mask[i : i + min_length] |= (
                window_counts[text[i : i + min_length]] > 1
            )
        runs = [
            list(run)
            for is_repeated, run in groupby(range(len(text)), repeat_mask.__getitem__)
            if is_repeated
        ]
        retained_bytes = np.frombuffer(text, np.uint8)[~repeat_mask].tobytes()
        yield doc_id, len(text), [(run[0], run[-1] + 1) for run in runs], retained_bytes


def assert_matches_brute_force(spark, rows, min_length, **options):
    result = remove_repeats(make_df(spark, rows), min_length, **options).collect()
    actual = [
        (r.doc_id, r.n_bytes, list(map(tuple, r.spans)), bytes(r.kept)) for r in result
    ]
    assert collect_sorted_rows(actual) == collect_sorted_rows(
        brute_force_remove_repeats(rows, min_length)
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab\0", max_size=40).map(str.encode), min_size=1, max_size=6))
def test_matching_statistics_equal_longest_common_prefix_with_other_suffixes(strings):
    suffixes = [string[i:] for string in strings for i in range(len(string))]
    expected = [
        max(
            (len(commonprefix([a, b])) for j, b in enumerate(suffixes) if i != j),
            default=0,
        )
        for i, a in enumerate(suffixes)
    ]
    assert build_index(strings).matching_statistics().tolist() == expected


def test_duplicate_texts_add_few_runs_to_index():
    text = make_random_text(300, 1).encode()
    assert build_index([text] * 50).n_runs <= build_index([text]).n_runs + 50


def test_edge_cases_match_brute_force(spark):
    passage = make_random_text(80, 1)
    long_text = make_random_text(60_000, 2)
    at_threshold = "x" + "0123456789" * 19 + "abcdefghi"
    below_threshold = make_random_text(40, 3).replace("ö", "o")[:199]
    rows = [
        (1, f"{make_random_text(50, 4)} {passage} {make_random_text(50, 5)}"),
        (2, passage + make_random_text(9, 6) + passage),
        (2, "the same id with another text " + passage[:300]),
        (None, passage[100:]),
        (None, None),
        (3, ""),
        (4, f"<{at_threshold}>"),
        (5, f"[{at_threshold}]"),
        (6, f"<{below_threshold}>"),
        (7, f"[{below_threshold}]"),
        (8, "a" * 201),
        (9, "b" * 200),
        (10, "é" * 150 + "è"),
        *[(11, make_random_text(60, 7))] * 2,
        (12, make_random_text(60, 8)[:150]),
        (13, make_random_text(60, 8)[150:]),
        (14, make_random_text(60, 8)[:300]),
        (15, long_text + long_text[70_000:70_400]),
    ]
    assert_matches_brute_force(spark, rows, 200)


@pytest.mark.parametrize(("length", "shard_bytes"), [(200, 2_000), (12, 300)])
def test_finds_all_repeats_with_skewed_anchors(spark, length, shard_bytes):
    shared_text = make_random_text(60, 0)
    rows = [
        (
            n,
            f"{make_random_text(25, n % 37)}{shared_text[n % 3 :]}{make_random_text(25, n + 100)}",
        )
        for n in range(1, 90)
    ]
    rows += [(n, apply_random_edits(shared_text, 1, n)) for n in range(100, 160)]
    assert_matches_brute_force(spark, rows, length, shard_bytes=shard_bytes)


def test_empty_input_returns_no_rows(spark):
    assert_matches_brute_force(spark, [], 200)


def test_query_matches_reference_sql(spark, small_dir, corpus_sql):
    expected = corpus_sql(small_dir, load_reference_sql("repeated_passages"))
    assert collect_sorted_rows(
        queries.repeated_passages(spark, small_dir)
    ) == collect_sorted_rows(expected)
