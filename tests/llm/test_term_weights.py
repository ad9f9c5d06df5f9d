import random

import numpy as np
import pytest

from changeflow.llm.scratch import ScratchWorkspace
from changeflow.llm.term_weights import TermWeights
from tests.llm.corpora import make_df, collect_sorted_rows

TERM_WEIGHTS_SCHEMA = "term BIGINT, frequency BIGINT, weight INT"


@pytest.mark.parametrize("broadcast_terms", [0, 40, 1000])
def test_sums_are_exact_for_any_broadcast_limit(spark, broadcast_terms):
    def parse_term_ids(texts):
        term_ids = [
            [int(word) for word in (text or "").split()] for text in texts.to_pylist()
        ]
        return np.array(sum(term_ids, []), np.int64), np.cumsum(
            [0, *map(len, term_ids)]
        )

    rng = random.Random(0)
    terms = [0, 63, -1, *(rng.randrange(-(2**63), 2**63) for _ in range(300))]
    weights = {term: rng.randrange(-(2**30), 2**30) for term in terms[:200]}
    weight_rows = [
        (term, rng.randrange(1, 99), weight) for term, weight in weights.items()
    ]
    weights_df = spark.createDataFrame(weight_rows, TERM_WEIGHTS_SCHEMA)
    docs = [(n % 7 or None, rng.choices(terms, k=n * n)) for n in range(30)] * 2
    docs_df = make_df(
        spark,
        [(n, " ".join(map(str, doc_terms))) for n, doc_terms in docs] + [(1, None)],
    )

    term_weights = TermWeights.of(weights_df, broadcast_terms)
    assert len(term_weights.frequent.value.terms) <= broadcast_terms
    with ScratchWorkspace(spark, "test") as scratch:
        sums = collect_sorted_rows(
            term_weights.sums(
                docs_df.select("doc_id", "text"), parse_term_ids, "doc_id", scratch
            )
        )
    expected = [
        (n, len(doc_terms), sum(weights.get(t, 0) for t in doc_terms))
        for n, doc_terms in [*docs, (1, [])]
    ]
    assert sums == collect_sorted_rows(expected)
