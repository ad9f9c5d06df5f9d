import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from changeflow.llm import queries
from changeflow.llm.arrays import lengths_to_offsets
from changeflow.llm.decontamination import (
    decontaminate,
    find_contamination,
    find_longest_matches,
)
from changeflow.llm.suffix_arrays import SuffixArray
from tests.llm.corpora import (
    make_df,
    make_random_text,
    collect_sorted_rows,
    load_reference_sql,
)

BENCHMARK_SCHEMA = "item_id BIGINT, text STRING"
QUESTION = make_random_text(30, 1)
BENCHMARK = [
    (2, QUESTION),
    (10, QUESTION[60:]),
    (10, "What is Love?"),
    (4, "la " * 12),
    (None, "nameless item"),
    (5, None),
    (6, "?!"),
    *[(7, "ÉCOLE primaire")] * 2,
]
DOCUMENTS = [
    (
        1,
        f"{make_random_text(20, 2)} {QUESTION.upper().replace('Ö', 'ö').replace(' ', ', ')} {make_random_text(20, 3)}",
    ),
    (2, " ".join(QUESTION.split()[:9])),
    (3, " ".join(QUESTION.split()[9:18])),
    (4, "so what... is-love, what is"),
    (4, "La " * 40),
    (None, "a nameless item"),
    (5, None),
    (6, ""),
    *[(7, "école primaire, École Primaire")] * 2,
    (8, f"{make_random_text(150_000, 4)} {QUESTION}"),
]


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(docs, benchmark, window):
    ngram_index = {}
    for item_id, text in benchmark:
        words = tokenize(text)
        for i in range(max(len(words) - window + 1, bool(words))):
            ngram_index.setdefault(tuple(words[i : i + window]), set()).add(item_id)
    for doc_id, text in docs:
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for width in {len(ngram) for ngram in ngram_index}:
            for i in range(len(words) - width + 1):
                if item_ids := ngram_index.get(tuple(words[i : i + width])):
                    matched_positions.update(range(i, i + width))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(matched_positions), sorted(
            map(str, matched_ids - {None})
        )


def assert_matches_brute_force(spark, docs, benchmark, window=10, **options):
    actual_df = find_contamination(
        make_df(spark, docs),
        make_df(spark, benchmark, BENCHMARK_SCHEMA),
        window,
        **options,
    )
    assert collect_sorted_rows(actual_df.drop("matches")) == collect_sorted_rows(
        brute_force_contamination(docs, benchmark, window)
    )


def random_rows(n_rows, word_limit, seed):
    rng = random.Random(seed)
    return [
        (n, " ".join(rng.choices("abc", k=rng.randrange(word_limit))))
        for n in range(n_rows)
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 2**40]), max_size=30), min_size=1, max_size=5
    )
)
def test_suffix_array_sorts_all_suffixes(sequences):
    symbols = np.array(
        [symbol for sequence in sequences for symbol in sequence], np.int64
    )
    index = SuffixArray.build(
        symbols, lengths_to_offsets([len(sequence) for sequence in sequences])
    )
    text = index.text.tolist()
    assert index.order.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@pytest.mark.parametrize("block_bytes", [10**6, 200])
def test_edge_cases_match_brute_force_across_block_sizes(spark, block_bytes):
    assert_matches_brute_force(spark, DOCUMENTS, BENCHMARK, block_bytes=block_bytes)


def test_dense_overlaps_match_brute_force(spark):
    items = [row for row in random_rows(15, 14, 2) if len(row[1]) > 6]
    assert_matches_brute_force(spark, random_rows(80, 60, 1), items, window=6)


@pytest.mark.parametrize(
    ("docs", "items"), [([], BENCHMARK), (DOCUMENTS, []), ([(1, None)], [])]
)
def test_empty_tables(spark, docs, items):
    assert_matches_brute_force(spark, docs, items)


def test_reports_match_once_with_offset_and_full_length(spark):
    actual_df = find_contamination(
        make_df(spark, DOCUMENTS[:1]), make_df(spark, BENCHMARK, BENCHMARK_SCHEMA)
    )
    assert collect_sorted_rows(actual_df.first().matches) == [(20, 30)]


def test_drops_only_contaminated_documents_and_preserves_columns(spark):
    actual_df = decontaminate(
        make_df(spark, DOCUMENTS), make_df(spark, BENCHMARK, BENCHMARK_SCHEMA)
    )
    expected_df = make_df(spark, [row for row in DOCUMENTS if row[0] in (2, 3, 5, 6)])
    assert (actual_df.columns, collect_sorted_rows(actual_df)) == (
        expected_df.columns,
        collect_sorted_rows(expected_df),
    )


def test_longest_matches_have_maximum_length_and_correct_offsets(spark):
    docs = dict(random_rows(30, 40, 3))
    items = dict(random_rows(6, 20, 4))
    matches = find_longest_matches(
        make_df(spark, docs.items()),
        make_df(spark, items.items(), BENCHMARK_SCHEMA),
        150,
    )
    matches = matches.collect()
    assert len(matches) == sum(len(text.split()) for text in items.values())
    for item_id, item_start, length, doc_id, doc_start in matches:
        suffix = items[int(item_id)].split()[item_start:]
        assert docs[doc_id].split()[doc_start : doc_start + length] == suffix[:length]
        extended_match = " ".join(suffix[: length + 1])
        assert length == len(suffix) or not any(
            extended_match in text for text in docs.values()
        )


def test_report_matches_reference_sql(spark, data_dir, corpus_sql):
    expected = corpus_sql(data_dir, load_reference_sql("benchmark_contamination"))
    report_df = queries.benchmark_contamination(spark, data_dir).drop("longest_match")
    assert collect_sorted_rows(report_df) == collect_sorted_rows(expected)
    assert any(contaminated for *_, contaminated in expected)
