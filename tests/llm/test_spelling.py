"""Tests for spelling variant grouping and normalization. All misspellings are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from duecast.llm import tables
from duecast.llm.grams import GramDictionary, GramIndexConfig
from duecast.llm.spelling import (
    VariantRule,
    group_spelling_variants,
    normalize_spelling,
    extract_word_occurrences,
)
from duecast.operators.frames import create_local_df
from tests.llm import brute_force
from tests.llm.corpora import collect_row_counts, documents, add_conflicting_columns


def make_words_df(spark, words):
    return create_local_df(spark, [(word,) for word in words], "word string").coalesce(
        3
    )


@given(
    st.dictionaries(
        st.text("ab\x02\x03", min_size=2, max_size=4), st.integers(1, 6), max_size=40
    ),
    st.text("ab", max_size=40),
    st.text("ab", max_size=40),
    st.sampled_from([("a", ""), ("b", ""), ("a", "b"), ("b", "a")]),
)
@settings(deadline=None, database=None, max_examples=1000)
def test_words_one_edit_apart_share_posting_list_and_satisfy_overlap_bound(
    frequencies, prefix, suffix, edit
):
    dictionary = GramDictionary(frequencies, GramIndexConfig(longest=4, max_list=2))
    original, edited = (dictionary.entry(prefix + middle + suffix) for middle in edit)
    assert set(original.probed) & set(edited.probed if edit[1] else edited.posted)
    assert len(set(original.grams) & set(edited.grams)) >= max(
        len(entry.grams) - entry.n_affected for entry in (original, edited)
    )


def test_only_frequent_grams_are_extended_and_posting_lists_are_bounded(spark):
    words = [
        f"station{a}{b}{c}"
        for a in "bcdfghjklm"
        for b in "bcdfghjklm"
        for c in "bcdfghjklm"
    ] + ["quartz"]
    dictionary = GramDictionary.fit(
        make_words_df(spark, words), GramIndexConfig(max_list=20)
    )
    assert dictionary.decompose("station") == [(0, 5), (1, 6), (2, 7)]
    assert dictionary.decompose("quartz") == [(n, n + 2) for n in range(5)]
    entries = map(dictionary.entry, words)
    assert (
        max(
            Counter(
                list_key
                for entry in entries
                for list_key in entry.probed + entry.posted
            ).values()
        )
        <= 20
    )


def test_grouping_matches_brute_force_on_dense_vocabulary(spark):
    rng, long_word = random.Random(1), "abé" * 700
    counts = {
        "".join(rng.choices("abé😀", k=rng.randint(1, 7))): rng.choice([1, 1, 2, 5, 25])
        for _ in range(1200)
    }
    counts |= {
        long_word: 5,
        long_word[:900] + long_word[901:]: 1,
        long_word + "b": 25,
        "": 1,
    }
    words_df = add_conflicting_columns(
        make_words_df(spark, [None, *Counter(counts).elements()]), "n form root"
    )
    groups_df = group_spelling_variants(
        words_df,
        VariantRule(min_length=0, min_count=1),
        GramIndexConfig(max_list=16, max_grams=300),
    )
    expected = brute_force.spelling_groups(counts)
    assert collect_row_counts(groups_df) == Counter(expected) and any(
        form and form != root for _, form, root, *_ in expected
    )


def test_groups_words_from_edge_case_documents(spark):
    text = (
        "Receive " * 125
        + "receve, " * 25
        + "receva! " * 5
        + "recieve " * 4
        + "short " * 9
        + "ÉCOLES_écoles " * 5
    )
    docs = add_conflicting_columns(
        documents(spark, [(1, text), (1, None), (None, "Écoles"), (2, "")]), "word run"
    )
    assert set(
        collect_row_counts(group_spelling_variants(extract_word_occurrences(docs)))
    ) == {
        ("receive", None, "receive", 125, 1, None),
        ("receve", "receive", "receive", 25, 2, 125),
        ("receva", "receve", "receive", 5, 1, 25),
        ("Écoles", None, "Écoles", 6, 1, None),
        ("écoles", None, "écoles", 5, 1, None),
    }


def test_empty_input_returns_no_groups(spark):
    assert (
        group_spelling_variants(extract_word_occurrences(documents(spark, []))).count()
        == 0
    )


@pytest.mark.parametrize("max_broadcast_ids", [tables.MAX_BROADCAST_IDS, 0])
def test_normalize_spelling_replaces_whole_words_and_preserves_case(
    spark, monkeypatch, max_broadcast_ids
):
    monkeypatch.setattr(tables, "MAX_BROADCAST_IDS", max_broadcast_ids)
    word_root_pairs = [
        ("staton", "station"),
        ("station", "station"),
        ("cafétria", "cafétéria"),
    ]
    groups_df = create_local_df(spark, word_root_pairs, "word string, root string")
    cases = [
        *[
            (
                1,
                "Staton, STATON\tstaton2 statons 🚉 Cafétria",
                "Station, STATION\tstation2 statons 🚉 Cafétéria",
            )
        ]
        * 2,
        (1, "another staTion", "another staTion"),
        (2, "a staton " * 30_000, "a station " * 30_000),
        (None, "staton", "staton"),
        (3, None, None),
        (4, "", ""),
    ]
    docs = add_conflicting_columns(
        documents(spark, [case[:2] for case in cases]), "word text_hash _variants"
    )
    normalized_df = normalize_spelling(docs, groups_df)
    assert normalized_df.columns == docs.columns
    assert collect_row_counts(normalized_df) == Counter(
        (doc_id, expected_text, *["mine"] * 3) for doc_id, _, expected_text in cases
    )
    assert (
        collect_row_counts(normalize_spelling(docs, groups_df.limit(0)))
        == collect_row_counts(docs)
        and normalize_spelling(docs.limit(0), groups_df).isEmpty()
    )


def test_normalize_spelling_resolves_variants_transitively(spark):
    docs = documents(spark, [(1, "platforms " * 25 + "platform " * 5 + "Platfrm")])
    groups_df = group_spelling_variants(
        extract_word_occurrences(docs), VariantRule(min_count=1)
    )
    assert (
        normalize_spelling(docs, groups_df).first().text
        == "platforms " * 30 + "Platforms"
    )
