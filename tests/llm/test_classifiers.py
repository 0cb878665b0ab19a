"""Tests for the toxicity and quality classifiers. All insults and junk text are synthetic."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, crc32

from duecast.llm import quality, queries
from duecast.llm.lexicon import NO_TERM, LexiconAutomaton, Term
from duecast.llm.text import Texts
from duecast.llm.toxicity import CONTEXT_CUES, fit_toxicity, score_toxicity
from duecast.llm.training import SampleLimits, sample_labelled_documents
from duecast.sources.storage import scratch_folder
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_row_counts,
    documents,
    labels,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
    add_conflicting_columns,
)

JUNK_TEXT = "BUY!!! NOW!!! $$$ " * 16


def predict_labels(spark, score_fn, model, texts) -> list[int]:
    return [
        row.predicted
        for row in score_fn(documents(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    ]


@given(
    st.dictionaries(
        st.text("abcé", min_size=1, max_size=6), st.integers(0, 2), max_size=6
    ),
    st.lists(st.text("abcéz😀", max_size=7), max_size=30),
)
@settings(deadline=None, database=None, max_examples=300)
def test_automaton_finds_nearest_term(lexicon, words):
    terms = [Term(*entry) for entry in lexicon.items()]
    for word, term_idx, edits in zip(
        words, *LexiconAutomaton(terms).match(pa.array(words, pa.string())), strict=True
    ):
        distances = [
            (brute_force.edit_distance(word, term.word), idx)
            for idx, term in enumerate(terms)
        ]
        assert (edits, term_idx) == min(
            (d for d in distances if d[0] <= terms[d[1]].max_edits),
            default=(0, NO_TERM),
        )


@given(
    st.text("abc", min_size=1, max_size=5),
    st.integers(0, 2),
    st.lists(st.text("abcz", max_size=8), max_size=30),
)
@settings(deadline=None, database=None, max_examples=200)
def test_stem_matches_nearest_word_prefix(stem, max_edits, words):
    automaton = LexiconAutomaton([Term(f"{stem}*", max_edits)])
    for word, term_idx, edits in zip(
        words, *automaton.match(pa.array(words, pa.string())), strict=True
    ):
        min_distance = min(
            brute_force.edit_distance(word[:length], stem)
            for length in range(len(word) + 1)
        )
        assert (edits, term_idx) == (
            (min_distance, 0) if min_distance <= max_edits else (0, NO_TERM)
        )


def test_toxicity_distinguishes_abuse_from_quotation_without_labels(spark):
    cases = {
        "You are an idiot.": 1,
        "you IDOIT": 1,
        "go away you m0ron": 1,
        "What an imbecile.": 1,
        'The sign read "you are an idiot" in red.': 0,
        "> you moron\nPlease keep this polite.": 0,
        "The witness said the cyclist shouted moron.": 0,
        "You are not stupid.": 0,
        "A scam, in sum.": 0,
        f'The sign read "{generate_text(9000, 1)}\nyou are an idiot {generate_text(900, 2)}" in red.': 0,
        f"It went «{generate_text(900, 1)}\n\n„you are an idiot“ you moron» and so on.": 0,
        'A 5" nail.\n\nYou are an idiot.\n\nA 6" nail.': 1,
        "“ " * 50_000 + "You are an idiot.": 1,
    }
    model = fit_toxicity(documents(spark, []), labels(spark, []))
    assert (
        dict(zip(cases, predict_labels(spark, score_toxicity, model, cases))) == cases
    )


def test_toxicity_learns_new_terms_and_benign_near_matches(spark):
    rows = [
        (
            n,
            f"{generate_text(20, n)} {'grobnik' if n % 4 == 0 else 'closer'} {generate_text(20, -n)}",
        )
        for n in range(200)
    ]
    model = fit_toxicity(
        documents(spark, rows),
        labels(spark, [(n, int(n % 4 == 0)) for n in range(200)]),
    )
    texts = [
        generate_text(20_000, 1) + " Grobnik",
        "such a grobnick",
        "you loser",
        "you come closer",
        generate_text(500, 999),
    ]
    assert predict_labels(spark, score_toxicity, model, texts) == [1, 1, 1, 0, 0]
    (hit,) = (
        score_toxicity(documents(spark, [(1, "“grobnick” twice: “grobnick”")]), model)
        .first()
        .hits
    )
    assert (hit.word, hit.term, hit.edits, hit.quoted) == (
        "grobnick",
        "grobnik",
        1,
        True,
    )


def test_large_lexicon_is_learned_without_truncation(spark):
    prefixes = ["".join(letters) for letters in product("bcdfghjklmn", repeat=3)]
    insults = [
        prefix * (14 if n == 0 else 3) for n, prefix in enumerate(prefixes[:1200])
    ]
    rows = [
        (n, f"w{n} {insults[n % 1200] if n < 4800 else 'fine'}") for n in range(12_000)
    ]
    model = fit_toxicity(
        documents(spark, rows), labels(spark, [(n, int(n < 4800)) for n, _ in rows])
    )
    assert set(insults) <= {term.word for term in model.finder.terms}
    assert predict_labels(spark, score_toxicity, model, [*insults, "fine"]) == [
        1
    ] * 1200 + [0]


def test_toxicity_scores_match_brute_force(spark):
    rng = random.Random(5)
    words = (
        'you not said " idiot idoit Moron moronn imbceile scum scam a the it is'.split()
    )
    rows = [
        *((n, " ".join(rng.choices(words, k=rng.randint(1, 12)))) for n in range(300)),
        *make_edge_case_rows(),
    ]
    model = fit_toxicity(documents(spark, []), labels(spark, []))
    for row in score_toxicity(documents(spark, rows), model).collect():
        assert row.score == pytest.approx(
            brute_force.toxicity(
                row.text, model.finder.terms, CONTEXT_CUES, model.weights
            )
        )


def test_stem_is_learned_from_rare_variants_but_not_from_one_frequent_word(spark):
    insults = [
        f"snarv{vowel}{consonant}" for vowel in "aeiou" for consonant in "klmnt"
    ] + ["plonker"] * 25
    words = [*insults, "plover", "plough", *["fine"] * 250]
    rows = [
        (n, f"{generate_text(20, n)} {word} {generate_text(20, 1000 + n)}")
        for n, word in enumerate(words)
    ]
    model = fit_toxicity(
        documents(spark, rows),
        labels(spark, [(n, int(n < len(insults))) for n, _ in rows]),
    )
    texts = ["such snarvish ways", "a plonker", "a plot", "a snare"]
    assert predict_labels(spark, score_toxicity, model, texts) == [1, 1, 0, 0]
    assert (
        score_toxicity(documents(spark, [(1, texts[0])]), model).first().hits[0].term
        == "snarv*"
    )


def test_attention_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    targets = np.array([1, 0, 1])
    bags = quality.extract_passage_features(
        Texts.of(
            pa.array([generate_text(150, 1), generate_text(60, 2) + JUNK_TEXT, ""])
        )
    )
    weights = {
        name: rng.normal(0, 0.4, value.shape)
        for name, value in quality.init_weights(rng).items()
    }

    def loss(overrides):
        scores = quality.forward(weights | overrides, bags).scores
        return -np.log(np.where(targets, scores, 1 - scores)).mean()

    for name, gradient in quality.compute_gradients(weights, bags, targets).items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        finite_diff = (
            loss({name: weights[name] + step}) - loss({name: weights[name] - step})
        ) / 2
        assert finite_diff == pytest.approx((gradient * step).sum(), rel=1e-4)


def test_quality_scores_match_brute_force(spark):
    rng = np.random.default_rng(1)
    weights = {
        name: rng.normal(0, 0.4, value.shape)
        for name, value in quality.init_weights(rng).items()
    }
    model = quality.QualityModel(weights, centre=np.array(0.1), spread=np.array(0.5))
    for row in quality.score_quality(
        documents(spark, [(1, JUNK_TEXT), *make_edge_case_rows()]), model
    ).collect():
        features = quality.extract_passage_features(
            Texts.of(pa.array([row.text], pa.string()))
        ).features
        assert row.score == pytest.approx(
            brute_force.compute_attention_score(
                (features - model.centre) / 0.5, weights
            )
        )


def test_attention_locates_single_low_quality_passage(spark):
    def make_text(seed, n_before, n_after, is_bad):
        return f"{generate_text(n_before, seed)} {JUNK_TEXT * is_bad}{generate_text(n_after, -seed)}"

    rows = [(n, make_text(n, n * 7 % 300, n * 11 % 200, n % 2)) for n in range(200)]
    model = quality.fit_quality(
        documents(spark, rows), labels(spark, [(n, 1 - n % 2) for n in range(200)])
    )
    good_text, bad_text = (
        make_text(777, 30 * quality.PASSAGE_WORDS, 5 * quality.PASSAGE_WORDS, is_bad)
        for is_bad in (0, 1)
    )
    assert predict_labels(
        spark, quality.score_quality, model, [good_text, bad_text]
    ) == [1, 0]
    weights = (
        documents(spark, [(1, bad_text)])
        .select(model.attention(col("text")))
        .first()[0]
    )
    assert (
        len(weights) == 36
        and np.argmax(weights) == 30
        and sum(weights) == pytest.approx(1)
    )


@pytest.mark.parametrize(
    "fit, score",
    [(fit_toxicity, score_toxicity), (quality.fit_quality, quality.score_quality)],
)
def test_edge_case_scores_depend_only_on_text(spark, fit, score):
    docs = add_conflicting_columns(
        documents(spark, make_edge_case_rows()), "label score predicted"
    )
    labels_df = labels(
        spark,
        [
            (900, 0),
            (901, None),
            (905, 1),
            (905, 0),
            (906, 7),
            (907, 1),
            (909, 0),
            (None, 1),
            (5, 1),
        ],
    )
    model = fit(docs, labels_df)
    scored_df = score(docs, model).select("text", "score", "predicted", "label")
    assert collect_row_counts(scored_df) == collect_row_counts(
        score(docs.repartition(5), model).select(scored_df.columns)
    )
    rows = scored_df.collect()
    assert len(rows) == len(make_edge_case_rows()) and len(set(rows)) == len(
        {text for _, text in make_edge_case_rows()}
    )
    assert all(
        0 <= row.score <= 1
        and row.predicted == (row.score >= 0.3)
        and row.label == "mine"
        for row in rows
    )
    assert score(documents(spark, []), model).collect() == []


def test_quality_filter_keeps_all_documents_without_labels(spark):
    docs = documents(spark, [(1, JUNK_TEXT), (2, None)])
    assert (
        quality.drop_low_quality(
            docs, quality.fit_quality(docs, labels(spark, []))
        ).count()
        == 2
    )


@pytest.mark.parametrize(
    "bound, n_expected", [(SampleLimits(7, 10**6), 7), (SampleLimits(50, 125), 12)]
)
def test_sample_respects_row_and_size_limits(spark, bound, n_expected):
    docs = documents(spark, [(n, "ten bytes.") for n in range(100)])
    labels_df = labels(spark, [(n, 1) for n in range(900)])
    with scratch_folder(spark, "test") as scratch_dir:
        assert (
            sample_labelled_documents(docs, labels_df, bound, scratch_dir).count()
            == n_expected
        )


@pytest.mark.parametrize(
    "query, column, rare_label, least_f1",
    [
        (queries.quality_scores, "quality", 0, 0.95),
        (queries.toxicity_scores, "toxic", 1, 0.9),
    ],
)
def test_held_out_f1_meets_threshold(
    spark, large_dir, query, column, rare_label, least_f1
):
    true_labels = dict(read_stored_rows(large_dir, "doc_id", column, table="labels"))
    rows = [
        row
        for row in query(spark, large_dir).collect()
        if row.held_out and row.doc_id in true_labels
    ]
    true_ids = {row.doc_id for row in rows if true_labels[row.doc_id] == rare_label}
    predicted_ids = {row.doc_id for row in rows if row.predicted == rare_label}
    assert (
        2 * len(true_ids & predicted_ids) / (len(true_ids) + len(predicted_ids))
        >= least_f1
    )


def test_training_labels_exclude_held_out_fold(spark, small_dir):
    for target in (queries.QUALITY_TARGET, queries.TOXICITY_TARGET):
        fold = crc32(col("doc_id").cast("string")) % target.n_folds
        folds = target.training_labels(spark, small_dir).select(fold)
        assert {row[0] for row in folds.collect()} == set(range(target.n_folds)) - {
            target.held_out_fold
        }
