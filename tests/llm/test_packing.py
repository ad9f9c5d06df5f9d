import zlib
from collections import Counter, defaultdict
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from changeflow.llm import queries
from changeflow.llm.packing import assemble_sequences, pack_mixture
from changeflow.llm.round_robin import CREDIT_BITS, RoundRobinSchedule
from changeflow.llm.token_ids import TextEncoder
from tests.llm.corpora import make_df, make_random_text, collect_sorted_rows

DOCS_WITH_SOURCE_SCHEMA = "doc_id BIGINT, text STRING, source STRING"
TOKENIZER_FILE = queries.resolve_tokenizer_file()
FRAGMENTS = [
    *"aJİÉÿµªΣß'.,!1 \n\t\x1c\xa0̌ 字🙂<|>",
    "'s",
    "'re",
    "<|endoftext|>",
    "word",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both_encoders(request):
    tokenizer_json = Path(TOKENIZER_FILE).with_name(request.param).read_text("utf-8")
    return TextEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(TOKENIZER_FILE)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def assert_densely_packed(chunks, sequence_length):
    """Assert that every sequence except the last is full and that no chunks overlap."""
    position = 0
    for chunk in sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset)):
        assert (chunk.sequence_id, chunk.offset) == divmod(position, sequence_length)
        assert 0 < chunk.length <= sequence_length - chunk.offset
        position += chunk.length


def count_tokens_per_sequence(chunks):
    counts = defaultdict(Counter)
    for chunk in chunks:
        counts[chunk.sequence_id][chunk.source] += chunk.length
    return [counts[sequence_id] for sequence_id in sorted(counts)]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_encoder_matches_reference_tokenizer(both_encoders, texts):
    encoder, tokenizer = both_encoders
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 90), st.integers(0, 50)), min_size=1, max_size=5)
)
def test_closed_form_schedule_matches_sequential_deficit_round_robin(queues):
    totals, weights = zip(*queues, strict=True)
    schedule = RoundRobinSchedule.of(totals, weights, window=7)
    deficits = [0] * len(totals)
    expected_positions = [[] for _ in totals]
    position = 0
    round_index = 0
    while position < sum(totals):
        phase = np.searchsorted(schedule.first_rounds, round_index, "right") - 1
        for queue, total in enumerate(totals):
            deficits[queue] += schedule.quanta[queue, phase]
            while (
                deficits[queue] >= 1 << CREDIT_BITS
                and len(expected_positions[queue]) < total
            ):
                deficits[queue] -= 1 << CREDIT_BITS
                expected_positions[queue].append(position)
                position += 1
        round_index += 1
    assert [
        schedule.positions(q, np.arange(n)).tolist() for q, n in enumerate(totals)
    ] == expected_positions


def test_edge_case_rows_round_trip_through_assembled_sequences(spark, ids_of):
    rows = [
        (1, make_random_text(30_000, 1), "web"),
        (2, None, "web"),
        (3, "", None),
        (None, "no id", "code"),
    ]
    rows += [(4, "said twice", "code")] * 2 + [
        (4, "same id", "books"),
        (5, make_random_text(99, 2), None),
    ]
    packed_df = pack_mixture(
        make_df(spark, rows, DOCS_WITH_SOURCE_SCHEMA),
        TOKENIZER_FILE,
        window=512,
        own_queues=2,
    )
    chunks = packed_df.collect()
    assert_densely_packed(chunks, 512)
    assembled_rows = assemble_sequences(packed_df, 512, pad_id=7).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assembled_rows
    }
    assert {len(ids) for ids in sequences.values()} == {512} and sequences[
        max(sequences)
    ][-1] == 7
    actual = Counter(
        (
            chunk.doc_id,
            chunk.doc_tokens,
            chunk.start + i,
            sequences[chunk.sequence_id][chunk.offset + i],
        )
        for chunk in chunks
        for i in range(chunk.length)
    )
    tokenized_docs = [(doc_id, ids_of(text)) for doc_id, text, _ in rows]
    assert actual == Counter(
        (n, len(ids), *indexed_token)
        for n, ids in tokenized_docs
        for indexed_token in enumerate(ids)
    )


def test_sequences_match_target_mixture_until_a_source_is_exhausted(spark):
    rows = [
        (n, make_random_text(20 + n % 50, n), ("web", "code", "books", "rest")[n % 4])
        for n in range(400)
    ]
    docs_df = make_df(spark, rows, DOCS_WITH_SOURCE_SCHEMA)
    weights = {"web": 0.6, "code": 0.397, "books": 0.003}
    chunks = pack_mixture(docs_df, TOKENIZER_FILE, weights, window=128).collect()
    assert_densely_packed(chunks, 128)
    sequence_counts = count_tokens_per_sequence(chunks)
    mixed_counts = [counts for counts in sequence_counts if counts["web"]][:-1]
    for source, weight in weights.items():
        assert all(abs(counts[source] - 128 * weight) <= 3 for counts in mixed_counts)
        # Deficits carry over, so even a source allocated under one token per sequence gets its share.
        assert (
            abs(
                sum(counts[source] for counts in mixed_counts)
                - 128 * weight * len(mixed_counts)
            )
            <= 3
        )
    assert not any(counts["rest"] for counts in mixed_counts) and set(
        sequence_counts[-1]
    ) == {"rest"}
    repacked_df = pack_mixture(
        docs_df.repartition(7), TOKENIZER_FILE, weights, window=128
    )
    assert collect_sorted_rows(repacked_df) == collect_sorted_rows(chunks)


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert pack_mixture(
        make_df(spark, rows, DOCS_WITH_SOURCE_SCHEMA), TOKENIZER_FILE
    ).count() == len(rows)


def test_query_packs_each_token_once_and_preserves_corpus_mixture(
    spark, data_dir, corpus_sql, ids_of
):
    texts = corpus_sql(data_dir, "SELECT doc_id, text FROM documents")
    tokenized_docs = {doc_id: np.array(ids_of(text), "<u4") for doc_id, text in texts}
    chunks = sorted(queries.pack_documents(spark, data_dir).collect())
    assert_densely_packed(chunks, 2048)
    tokens_seen = Counter()
    for doc_id, start, length, checksum, doc_tokens, *_ in chunks:
        assert (start, doc_tokens) == (tokens_seen[doc_id], len(tokenized_docs[doc_id]))
        assert checksum == zlib.crc32(tokenized_docs[doc_id][start : start + length])
        tokens_seen[doc_id] += length
    assert tokens_seen == {doc_id: len(ids) for doc_id, ids in tokenized_docs.items()}
    sequence_counts = count_tokens_per_sequence(chunks)
    for source, total in sum(sequence_counts, Counter()).items():
        expected_count = 2048 * total / tokens_seen.total()
        assert all(
            abs(counts[source] - expected_count) <= 20
            for counts in sequence_counts[:-1]
        )
