import pytest
from pyspark.sql.functions import col

from changeflow.llm.fingerprints import BottomK, sketch_to_hex
from changeflow.plans.frames import with_columns_computed_once
from tests.llm.corpora import (
    apply_random_edits,
    make_df,
    make_random_text,
    get_shingles,
)


def compute_sketch_estimates(spark, bottom_k, pairs):
    pairs_df = make_df(
        spark, [(n, *pair) for n, pair in enumerate(pairs)], "n INT, a STRING, b STRING"
    )
    sketches_df = with_columns_computed_once(
        pairs_df, x=bottom_k.sketch(col("a")), y=bottom_k.sketch(col("b"))
    )
    x, y = col("x"), col("y")
    metrics = (
        bottom_k.resemblance(x, y),
        bottom_k.containment(x, y),
        bottom_k.distinct_count(x),
    )
    return [tuple(row) for row in sketches_df.orderBy("n").select(*metrics).collect()]


def compute_exact_metrics(text_a, text_b):
    a, b = get_shingles(text_a), get_shingles(text_b)
    return (
        len(a & b) / len(a | b) if a | b else 1,
        len(a & b) / len(a) if a else 1,
        len(a),
    )


def test_estimates_are_exact_for_texts_with_few_shingles(spark):
    text = make_random_text(50, 1)
    pairs = [
        (text, apply_random_edits(text, 2, 1)),
        (text[:120], text),
        ("Two  Words", "two\nwords"),
        ("a", "b"),
    ]
    pairs += [
        (None, ""),
        (" ", text),
        (text, None),
        ("la " * 99, "la " * 5),
        ("a b", "b a"),
    ]
    assert compute_sketch_estimates(spark, BottomK(), pairs) == [
        compute_exact_metrics(*pair) for pair in pairs
    ]


def test_estimates_are_within_sampling_error_for_long_texts(spark):
    text = make_random_text(100_000, 2)
    pairs = [
        (text, apply_random_edits(text, 5_000, 3)),
        (text[300_000:], text),
        (text, make_random_text(9_000, 4)),
    ]
    for estimates, pair in zip(
        compute_sketch_estimates(spark, BottomK(k=512), pairs), pairs, strict=True
    ):
        assert estimates[:2] == pytest.approx(
            compute_exact_metrics(*pair)[:2], abs=0.07
        )
        assert estimates[2] == pytest.approx(compute_exact_metrics(*pair)[2], rel=0.15)


def test_containment_is_null_when_sketch_ranges_do_not_overlap(spark):
    assert (
        compute_sketch_estimates(
            spark, BottomK(k=4), [("tiny", make_random_text(20_000, 5))]
        )[0][1]
        is None
    )


def test_merged_chunk_sketches_match_full_document_sketch(spark):
    bottom_k = BottomK(k=32)
    words = make_random_text(3_004, 6).split()
    chunks = [" ".join(words[start : start + 104]) for start in range(0, 3_000, 100)]
    rows = [(1, chunk) for chunk in [*chunks, chunks[0], None]] + [
        (None, " ".join(words)),
        (2, None),
    ]
    sketches_df = make_df(spark, rows).withColumn(
        "sketch", bottom_k.sketch(col("text"))
    )
    merged_df = bottom_k.merge_parts(sketches_df, ["doc_id"]).select(
        "doc_id", sketch_to_hex(col("sketch"))
    )
    fingerprints = dict(merged_df.collect())
    assert fingerprints[1] == fingerprints[None] and len(fingerprints[1]) == 32 * 16
    assert fingerprints[2] == ""
    assert bottom_k.merge_parts(sketches_df.limit(0), ["doc_id"]).isEmpty()
