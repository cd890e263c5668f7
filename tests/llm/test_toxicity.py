"""Tests for the label model on simulated votes and the toxicity classifier on held-out documents."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skyvet.llm.label_model import LabelModel
from skyvet.llm.text import Texts
from skyvet.llm.toxicity import classify_toxicity, fit_toxicity
from skyvet.llm.toxicity_voters import LEXICONS, PATTERNS, LabellingFunctions
from skyvet.sources.tables import create_local_table
from tests.llm.made_up import EDGE_CASE_ROWS, documents, make_prose

# Synthetic insults: English that the built-in labelling functions match, and invented slang that they don't.
ENGLISH_INSULTS = ["You IDIOT, you loser!", "Pathetic scum.", "Shut up, moron."]
SLANG_INSULTS = ["zorgle", "zorgful", "zorgish", "vexnib", "quazz"]


def make_corpus(make_insult):
    return [
        (
            n,
            f"{make_prose(n, 40)} {make_insult(n // 5) if n % 5 == 0 else ''} {make_prose(-n, 9)}",
        )
        for n in range(500)
    ]


def make_labels(spark, doc_ids):
    return create_local_table(
        spark,
        [(doc_id, int(doc_id % 5 == 0)) for doc_id in doc_ids],
        "doc_id long, label int",
    )


def make_rare_words(count):
    return [f"{i * 7919 % 16**5:05x}q" for i in range(count)]


def train_and_flag(spark, toxic_texts, **fit_kwargs):
    """Train on a slang corpus plus ``toxic_texts`` labelled toxic; return the model and the flagged corpus IDs."""
    rows = make_corpus(lambda n: f"{SLANG_INSULTS[n % 5]} {SLANG_INSULTS[n % 3]}")
    toxic_rows = list(zip(range(1_000, 10**6, 5), toxic_texts))
    labels_df = make_labels(spark, [*range(300), *(doc_id for doc_id, _ in toxic_rows)])
    model = fit_toxicity(documents(spark, rows + toxic_rows), labels_df, **fit_kwargs)
    result = classify_toxicity(documents(spark, rows), model).collect()
    return model, sorted(row.doc_id for row in result if row.predicted)


def test_labelling_functions_match_words_stems_and_phrases():
    labelling_functions = LabellingFunctions(LEXICONS, PATTERNS)
    votes, *_ = labelling_functions.read(
        Texts(
            pa.array(
                ["Loser", "closer to the scumble", None, "“Idiots”\nshut up", "scum"]
            )
        )
    )
    matched = [
        [name for name, vote in zip(labelling_functions.names, row) if vote]
        for row in votes
    ]
    assert matched == [
        ["contempt"],
        [],
        [],
        ["stupidity", "hostility"],
        ["dehumanising"],
    ]


def test_label_model_estimates_accuracies_and_detects_correlated_votes():
    rng = np.random.default_rng(1)
    true_labels = rng.random(20_000) < 0.2
    vote_rates = np.where(
        true_labels[:, None], [0.7, 0.6, 0.8, 0.5, 0.6], [0.01, 0.02, 0.01, 0.15, 0.03]
    )
    votes = rng.random(vote_rates.shape) < vote_rates
    votes = np.hstack([votes, votes[:, 3:4]])
    model = LabelModel.fit(
        votes,
        np.ones(len(votes)),
        np.where(np.arange(len(votes)) < 1_000, true_labels, np.nan),
    )
    assert model.accuracies == pytest.approx(
        [true_labels[column].mean() for column in votes.T], abs=0.05
    )
    assert model.correlations[3, 5] > 0.95 and abs(model.correlations[0, 1]) < 0.1
    correlated_votes = np.array([[0, 0, 0, 1, 0, 1]], bool)
    assert model.posterior(correlated_votes)[0] == pytest.approx(
        true_labels[(votes == correlated_votes).all(axis=1)].mean(), abs=0.02
    )


def test_learns_slang_from_labels_and_classifies_held_out_and_edge_case_rows(spark):
    rows = make_corpus(
        lambda n: f"{SLANG_INSULTS[n % 5]} {SLANG_INSULTS[n % 3].title()}!"
    )
    rows += [
        (1_000, f"{make_prose(1, 200_000)} zorgle vexnib"),
        (1_001, make_prose(1, 200_000)),
        *EDGE_CASE_ROWS,
    ]
    docs_df = documents(spark, rows).withColumns(
        {"score": F.lit("clash"), "label": F.lit(1), "key": F.lit(1)}
    )
    model = fit_toxicity(
        docs_df, make_labels(spark, [*range(300), 9001, 9006, 0]), max_documents=400
    )
    result = classify_toxicity(docs_df, model).collect()
    assert len(result) == len(rows) and all(0 < row.score < 1 for row in result)
    assert sorted(row.doc_id for row in result if row.predicted) == [
        *range(0, 500, 5),
        1_000,
    ]


def test_classifier_learns_out_of_lexicon_terms_without_labels(spark):
    docs_df = documents(
        spark,
        make_corpus(
            lambda n: f"{ENGLISH_INSULTS[n % 3]} {ENGLISH_INSULTS[n % 2]} vexnib"
        ),
    )
    model = fit_toxicity(docs_df, make_labels(spark, []))
    flagged_ids = [
        row.doc_id
        for row in classify_toxicity(docs_df, model).collect()
        if row.predicted
    ]
    assert sorted(flagged_ids) == [*range(0, 500, 5)]
    neutral_row, slang_row = sorted(
        classify_toxicity(
            documents(spark, [(1, "ba di"), (2, "ba vexnib")]), model
        ).collect()
    )
    assert slang_row.score > 10 * neutral_row.score


def test_near_duplicates_of_long_toxic_text_do_not_displace_slang_terms(spark):
    words = make_rare_words(1_500)
    near_duplicates = [
        " ".join([*words[:n], "ba", *words[n + 1 :]]) for n in range(400)
    ]
    model, flagged_ids = train_and_flag(spark, near_duplicates, max_documents=400)
    assert flagged_ids == [*range(0, 500, 5)]
    assert not set(words) & {*model.voters.terms, *model.further_terms}


def test_keeps_all_predictive_terms_when_distinct_texts_share_a_passage(spark):
    words = make_rare_words(800)
    model, flagged_ids = train_and_flag(
        spark, [f"{make_prose(1_000 + n, 2_000)} {' '.join(words)}" for n in range(70)]
    )
    assert flagged_ids == [*range(0, 500, 5)]
    assert {*words, *SLANG_INSULTS} <= {*model.voters.terms, *model.further_terms}


def test_classifier_trains_on_posteriors_even_for_labelled_documents(spark):
    mislabelled = [f"{make_prose(1_000 + n, 40)} blenk" for n in range(3)]
    model, flagged_ids = train_and_flag(spark, mislabelled)
    assert flagged_ids == [*range(0, 500, 5)]
    assert (
        classify_toxicity(documents(spark, list(enumerate(mislabelled))), model)
        .filter("predicted = 1")
        .isEmpty()
    )


def test_handles_empty_input(spark):
    empty_df = documents(spark, [])
    assert (
        classify_toxicity(
            empty_df, fit_toxicity(empty_df, make_labels(spark, []))
        ).collect()
        == []
    )
