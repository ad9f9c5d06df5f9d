import hashlib

import pytest

import corpus_pipeline
from changeflow.llm.corpus import SCHEMAS
from tests.llm.corpora import apply_random_edits, make_df


def run_pipeline_stages(spark, docs_df, data_dir, workspace):
    """Run the stages in order, materializing each to Parquet, and return their outputs by name."""
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, data_dir).write.parquet(workspace.path(name))
        results[name] = spark.read.parquet(workspace.path(name))
        assert name == "packing" or results[name].dtypes == docs_df.dtypes
        docs_df = results[name]
    return results


def test_each_stage_affects_only_its_target_rows(
    spark, data_dir, corpus_sql, workspace
):
    def load_texts_by_quality(quality):
        query = f"""SELECT text FROM documents JOIN labels USING (doc_id)
                        WHERE quality = {quality} AND n_chars > 2000 ORDER BY doc_id"""
        return [text for (text,) in corpus_sql(data_dir, query)]

    good_texts = [
        " ".join(reversed(text.split()[:300]))
        for text in load_texts_by_quality(1)
        if "=" not in text
    ]
    (benchmark_text,) = corpus_sql(
        data_dir, "SELECT text FROM benchmark ORDER BY item_id"
    )[0]
    # This is a dummy token, not a real credential.
    text_with_secret = (
        f'{good_texts[2]} token = "{hashlib.sha1(b"made up").hexdigest()}"'
    )
    texts = [
        good_texts[0],
        load_texts_by_quality(0)[0],
        apply_random_edits(good_texts[0], 2, 0),
        f"{good_texts[1]} {benchmark_text}",
        text_with_secret,
        None,
        "",
    ]
    rows = [(n, text, "en", "web", len(text or "")) for n, text in enumerate(texts)]
    rows += [rows[0], (None, " ".join([good_texts[3]] * 200), None, None, None)]
    docs_df = make_df(spark, rows, SCHEMAS["documents"])

    results = run_pipeline_stages(spark, docs_df, data_dir, workspace)
    ids_by_stage = {
        name: sorted((r.doc_id for r in df.collect()), key=str)
        for name, df in results.items()
    }
    assert ids_by_stage["quality"] == [0, 0, 2, 3, 4, 5, 6, None]
    assert ids_by_stage["near_duplicates"] == [0, 3, 4, 5, 6, None]
    assert (
        ids_by_stage["decontamination"] == ids_by_stage["secrets"] == [0, 4, 5, 6, None]
    )
    assert set(ids_by_stage["packing"]) == {0, 4, 5, 6, None}
    redacted_by_id = {
        row.doc_id: (row.text, row.n_chars) for row in results["secrets"].collect()
    }
    expected_text = f'{good_texts[2]} token = "[REDACTED]"'
    assert [redacted_by_id[n] for n in (0, 4, 5)] == [
        rows[0][1::3],
        (expected_text, len(expected_text)),
        (None, 0),
    ]


def test_empty_input_returns_no_rows_at_every_stage(spark, small_dir, workspace):
    results = run_pipeline_stages(
        spark, make_df(spark, [], SCHEMAS["documents"]), small_dir, workspace
    )
    assert all(result_df.isEmpty() for result_df in results.values())


def test_pipeline_packs_most_high_quality_docs_and_no_low_quality_docs(
    spark, small_dir, corpus_sql
):
    packed_ids = {row.doc_id for row in corpus_pipeline.run(spark, small_dir).collect()}
    labels = dict(corpus_sql(small_dir, "SELECT doc_id, quality FROM labels"))
    high_quality_ids = {doc_id for doc_id, quality in labels.items() if quality}
    assert packed_ids & set(labels) <= high_quality_ids
    assert len(packed_ids & high_quality_ids) / len(high_quality_ids) == pytest.approx(
        0.85, abs=0.15
    )
