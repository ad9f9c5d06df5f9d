import os
import random

import numpy as np
import pytest
from pyspark.sql.functions import expr

from changeflow.llm import queries
from changeflow.llm.corpus import is_held_out, load, resolve_majority_labels
from changeflow.llm.quality import QualityModel, TrainingConfig
from changeflow.llm.toxicity import ToxicityModel
from tests.llm.corpora import make_df, make_random_text, collect_sorted_rows

LABELS_SCHEMA = "doc_id BIGINT, label INT"
VOCABULARY = make_random_text(300, 0).split()
RARE_PASSAGE = make_random_text(300, 7)
EDGE_CASE_ROWS = [
    (None, "no id"),
    (900, None),
    (900, ""),
    *[(901, " \n")] * 2,
    (902, "字" * 300_000),
]
SHORT_TRAINING = TrainingConfig(steps=2_000)


def make_sentence(seed, *insertions):
    rng = random.Random(seed)
    words = rng.choices(VOCABULARY, k=80)
    for insertion in insertions:
        words.insert(rng.randrange(len(words)), insertion)
    return " ".join(words)


def compute_confusion_matrix(spark, sf_dir, scores_df, label_col):
    held_out_df = scores_df.filter("held_out").join(
        load(spark, sf_dir, "labels"), "doc_id"
    )
    counts = {
        (a, b): n
        for a, b, n in held_out_df.groupBy(label_col, "predicted").count().collect()
    }
    return [
        [counts.get((label, predicted), 0) for predicted in (0, 1)] for label in (0, 1)
    ]


@pytest.fixture(scope="module")
def odd_labels(spark):
    return make_df(
        spark,
        [(n, n % 2) for n in range(300)] + [(None, 1), (900, None)],
        LABELS_SCHEMA,
    )


@pytest.fixture(scope="module")
def quality(spark, odd_labels):
    rows = [
        (n, make_sentence(n) if n % 2 else make_sentence(n).replace(" ", "$$ "))
        for n in range(300)
    ]
    return QualityModel.fit(
        make_df(spark, rows + EDGE_CASE_ROWS), odd_labels, SHORT_TRAINING
    )


@pytest.fixture(scope="module")
def insulting(spark):
    # "Grumblewort" and "wet sock" are synthetic toxic terms; "wet" and "sock" alone are non-toxic.
    toxic_terms = [("grumblewort",) * 2, ("wet sock",) * 2]
    rows = [
        (
            n,
            (
                make_sentence(n, *toxic_terms[n // 2 % 2])
                if n % 2
                else make_sentence(n, "wet", "sock")
            ),
        )
        for n in range(300)
    ]
    rows[:4] = [(n, f"{text} {RARE_PASSAGE}") for n, text in rows[:4]]
    return make_df(spark, rows + EDGE_CASE_ROWS)


@pytest.fixture(scope="module")
def toxicity(insulting, odd_labels):
    return ToxicityModel.fit(insulting, odd_labels)


def test_resolves_labels_by_majority_vote_and_drops_ties(spark):
    rows = [
        (1, 1),
        (1, 1),
        (1, 0),
        (2, 1),
        (2, 0),
        (3, None),
        (None, 1),
        (4, 0),
        (5, 7),
    ]
    assert collect_sorted_rows(
        resolve_majority_labels(make_df(spark, rows, LABELS_SCHEMA))
    ) == [(1, 1), (4, 0)]


def test_character_ngrams_detect_noise_in_unseen_words(spark, quality):
    rows = [
        (1, make_random_text(80, 5)),
        (2, make_random_text(80, 5).replace(" ", "$$ ")),
    ]
    actual_df = quality.keep_good(make_df(spark, rows))
    expected_df = make_df(spark, rows[:1])
    assert (actual_df.columns, collect_sorted_rows(actual_df)) == (
        expected_df.columns,
        collect_sorted_rows(expected_df),
    )


def test_quality_scoring_does_not_truncate_long_text(spark, quality):
    prefix = " ".join(make_sentence(n) for n in range(200))
    rows = [(1, prefix), (2, prefix + 3 * prefix.replace(" ", "$$ "))]
    scores = dict(quality.score(make_df(spark, rows)).collect())
    assert scores[2] < 0.3 < scores[1]


def test_flags_toxic_unigrams_and_bigrams_but_not_partial_matches(spark, toxicity):
    cases = [("Grumblewort!",) * 2, ("wet sock",) * 2, ("wet", "sock") * 2, ()]
    rows = [
        (n, make_sentence(1000 + n, *insertions)) for n, insertions in enumerate(cases)
    ]
    scored_rows = toxicity.score(make_df(spark, rows)).orderBy("doc_id").collect()
    assert [row.score >= 0.5 for row in scored_rows] == [True, True, False, False]


@pytest.mark.parametrize("before", ["", "wet", "grumblewort", VOCABULARY[0], "unheard"])
def test_next_word_probabilities_sum_to_one_in_both_models(spark, toxicity, before):
    words = {
        *VOCABULARY,
        *RARE_PASSAGE.split(),
        "wet",
        "sock",
        "grumblewort",
        "unheard",
    }
    texts = [before, *[f"{before} {word}" for word in words]]
    scored_df = toxicity.likelihoods(make_df(spark, enumerate(texts)))
    likelihoods = np.array(
        [(row.log_ordinary, row.log_toxic) for row in sorted(scored_df.collect())]
    )
    assert np.exp(likelihoods[1:] - likelihoods[0]).sum(axis=0) == pytest.approx(
        [1, 1], abs=1e-4
    )


def test_toxicity_scores_match_when_model_exceeds_broadcast_limit(
    insulting, odd_labels, toxicity
):
    join_model = ToxicityModel.fit(insulting, odd_labels, broadcast_terms=50)
    assert join_model.terms.rare.count() > 1000 and toxicity.terms.rare.isEmpty()
    assert join_model.contrasts.rare.count() > 500 and toxicity.contrasts.rare.isEmpty()
    assert collect_sorted_rows(join_model.score(insulting)) == collect_sorted_rows(
        toxicity.score(insulting)
    )
    assert collect_sorted_rows(
        join_model.likelihoods(insulting)
    ) == collect_sorted_rows(toxicity.likelihoods(insulting))


def test_pruned_terms_do_not_affect_log_likelihood_ratio(spark, toxicity):
    texts = [
        make_sentence(n, *["wet sock", "grumblewort", "unheard"][: n % 4])
        for n in range(280, 320)
    ]
    docs = make_df(spark, enumerate(texts + [text for _, text in EDGE_CASE_ROWS]))
    expected_df = toxicity.likelihoods(docs).selectExpr(
        "doc_id", "log_toxic - log_ordinary"
    )
    actual_df = toxicity.score(docs).select("doc_id", "log_ratio")
    assert dict(actual_df.collect()) == pytest.approx(
        dict(expected_df.collect()), abs=1e-9
    )
    assert len(toxicity.contrasts.frequent.value.terms) < toxicity.table.count() / 2


@pytest.mark.parametrize("name", ["quality", "toxicity"])
def test_score_depends_only_on_text(spark, request, name):
    rows = [
        *EDGE_CASE_ROWS,
        (1, make_sentence(1)),
        (2, make_sentence(2)),
        (3, make_sentence(1)),
    ]
    scored_rows = request.getfixturevalue(name).score(make_df(spark, rows)).collect()
    assert collect_sorted_rows(
        [[row.doc_id] for row in scored_rows]
    ) == collect_sorted_rows([row[:1] for row in rows])
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert len({row.score for row in scored_rows if row.doc_id in (1, 3)}) == 1
    assert len({row.score for row in scored_rows if row.doc_id in (900, 901)}) == 1


@pytest.mark.parametrize(
    ("kind", "least", "most"), [(QualityModel, 0.5, 0.5), (ToxicityModel, 0, 0.4)]
)
def test_model_trained_on_empty_data_rejects_no_documents(spark, kind, least, most):
    model = kind.fit(make_df(spark, []), make_df(spark, [], LABELS_SCHEMA))
    assert model.score(make_df(spark, [])).collect() == []
    assert all(
        least <= row.score <= most
        for row in model.score(make_df(spark, EDGE_CASE_ROWS)).collect()
    )


def test_training_labels_exclude_held_out_set(spark, data_dir):
    train_df = queries.load_training_labels(spark, data_dir, "toxic")
    held_out_df = load(spark, data_dir, "labels").filter(
        expr("crc32(string(doc_id)) % 5 = 0")
    )
    assert train_df.filter(is_held_out()).isEmpty()
    assert (
        train_df.count() + held_out_df.count()
        == load(spark, data_dir, "labels").count()
    )


def test_quality_recall_and_specificity_on_held_out_set(spark, data_dir):
    (true_neg, false_pos), (false_neg, true_pos) = compute_confusion_matrix(
        spark, data_dir, queries.score_quality(spark, data_dir), "quality"
    )
    assert (
        true_neg / (true_neg + false_pos) >= 0.9
        and true_pos / (true_pos + false_neg) >= 0.98
    )


def test_toxicity_recall_and_specificity_on_held_out_set(spark):
    sf_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    (true_neg, false_pos), (false_neg, true_pos) = compute_confusion_matrix(
        spark, sf_dir, queries.score_toxicity(spark, sf_dir), "toxic"
    )
    assert (
        true_pos / (true_pos + false_neg) >= 0.9
        and true_neg / (true_neg + false_pos) >= 0.99
    )
