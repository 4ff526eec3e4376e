"""Tests for the toxicity classifier chain. All abusive words are synthetic."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfrank.llm import queries, toxicity
from shelfrank.llm.toxicity import drop_toxic, fit_chain, score_toxicity
from shelfrank.sources.tables import read_table, create_local_dataframe
from tests.llm.support import documents, random_text, with_clashing_columns
from tests.support import rows

INSULTS = ["grumbo", "snarkface", "snarkhead", "snarkling"]
THREATS = ["zorch", "blamtag"]
LABELS_SCHEMA = "doc_id long, insult int, threat int, toxic int"


@pytest.fixture(scope="module")
def chain(spark):
    rng, texts, labels = Random(0), [], []
    for doc_id in range(1200):
        insult = int(rng.random() < 0.12)
        threat = int(rng.random() < 0.08)
        abusive_words = rng.choices(INSULTS, k=insult) + rng.choices(THREATS, k=threat)
        texts.append(" ".join([random_text(rng, rng.randint(3, 60)), *abusive_words]))
        labels.append(
            (doc_id, None if doc_id % 10 == 0 else insult, threat, insult | threat)
        )
    labels_df = create_local_dataframe(
        spark, [*labels, labels[0], (None, 1, 1, 1), (5000, 1, 1, 1)], LABELS_SCHEMA
    )
    input_dfs = map(
        with_clashing_columns, (documents(spark, [*texts, None]), labels_df)
    )
    return fit_chain(*input_dfs, ["insult", "threat", "toxic"])


def test_detects_each_category_regardless_of_document_length(spark, chain):
    clean_text = random_text(Random(9), 150_000)
    texts = [
        "qb GRUMBO!",
        "zorch qc",
        "qd snarkiest zorch grumbo",
        f"{clean_text} blamtag",
        clean_text,
        "qb qc",
        "",
        None,
    ]
    scored_rows = rows(
        score_toxicity(with_clashing_columns(documents(spark, texts)), chain)
    )
    assert [row[1] for row in scored_rows] == [True] * 4 + [False] * 4
    assert [(threat > 0.5, insult > 0.5) for *_, threat, insult in scored_rows[:3]] == [
        (0, 1),
        (1, 0),
        (1, 1),
    ]
    assert scored_rows[-1][2:] == scored_rows[-2][2:] == (0.0, 0.0, 0.0)


def test_learns_every_word_in_large_abusive_vocabulary(spark):
    rng = Random(1)
    abusive_words = [
        "z" + "".join(rng.choices("bcdfghklmnprstvw", k=9)) for _ in range(700)
    ]
    texts = [
        f"{random_text(rng, 8)} {word}" for word in abusive_words * 4 + [""] * 9000
    ]
    labels_df = create_local_dataframe(
        spark,
        [(n, int(n < 4 * len(abusive_words))) for n in range(len(texts))],
        "doc_id long, toxic int",
    )
    chain = fit_chain(documents(spark, texts), labels_df, ["toxic"])
    test_df = documents(
        spark, [f"{random_text(rng, 8)} {word}" for word in abusive_words + [""] * 300]
    )
    flagged_rows = rows(score_toxicity(test_df, chain).where("is_toxic"), "doc_id")
    assert len(flagged_rows) == len(abusive_words)
    assert flagged_rows == [(n,) for n in range(len(abusive_words))]


def test_chained_classifiers_use_only_upstream_probabilities(chain):
    assert not np.triu(chain.weights[:, :3]).any()
    assert (chain.weights[2, :2] > 1).all()


def test_downstream_classifiers_train_on_out_of_fold_predictions():
    # Each feature marks the positives of one fold, so it fits that fold perfectly and has no signal in the others.
    labels = np.arange(400) % 5 // 4
    fold_ids = np.arange(400) // 100
    features = (labels[:, None] * (fold_ids[:, None] == np.arange(4))).astype(np.uint8)
    feature_indices = {(0, held_out_fold): np.arange(4) for held_out_fold in range(5)}
    weights, _ = toxicity._fit_chain_classifiers(
        features, np.array([labels, labels]), fold_ids, 4, feature_indices
    )
    assert (weights[0, 2:] > 3).all()
    assert weights[1, 0] == 0


def test_drop_toxic_leaves_clean_rows_unchanged(spark, chain):
    docs_df = with_clashing_columns(
        documents(
            spark, [(1, "qb"), (1, "qb"), (None, None), (2, "zorch"), (None, "zorch")]
        )
    )
    assert rows(drop_toxic(docs_df, chain)) == rows(
        docs_df.where("text IS DISTINCT FROM 'zorch'")
    )
    assert rows(score_toxicity(docs_df.limit(0), chain)) == []


@pytest.mark.parametrize("labels", [[], [(0, 0, 0, 0), (1, None, None, None)]])
def test_flags_nothing_when_trained_without_positive_labels(spark, labels):
    docs_df = documents(spark, ["qb", "zorch"])
    chain = fit_chain(
        docs_df,
        create_local_dataframe(spark, labels, LABELS_SCHEMA),
        ["insult", "toxic"],
    )
    assert rows(score_toxicity(docs_df, chain), "is_toxic") == [(False,), (False,)]


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark, data_dir):
    docs_df = read_table(spark, data_dir, "documents")
    labels_df = read_table(spark, data_dir, "labels")
    is_held_out = F.hash("doc_id") % 3 == 0
    scored_df = score_toxicity(
        docs_df, fit_chain(docs_df, labels_df.where(~is_held_out), ["toxic"])
    )
    held_out_pdf = scored_df.join(labels_df.where(is_held_out), "doc_id").toPandas()
    assert held_out_pdf[held_out_pdf.toxic == 1].is_toxic.mean() > 0.6
    assert held_out_pdf[held_out_pdf.toxic == 0].is_toxic.mean() < 0.03
    assert queries.toxicity_scores(spark, data_dir).count() == docs_df.count()
