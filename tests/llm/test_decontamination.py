"""Tests for benchmark decontamination. All benchmark questions are synthetic."""

from __future__ import annotations

import random

import pytest

from duecast.llm import decontamination, queries
from duecast.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    flag_contamination,
)
from duecast.operators.frames import create_local_df
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_row_counts,
    documents,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
    add_conflicting_columns,
)

TEMPLATE = (
    "{0} carries {2} {4} of flour up the hill and hands {3} {4} of it over to {1}. "
    "How much of the flour does {5} still have to carry down the other side?"
)
QUESTION = TEMPLATE.format("Tom", "Ivy", "12", "3", "kg", "Tom")
INSTRUCTION = "read the passage below with great care and then choose the one answer that fits it best"


def benchmark(
    spark,
    rows=(
        (1, QUESTION),
        (1, QUESTION),
        (2, None),
        (3, "?!"),
        (None, generate_text(70, 50)),
    ),
):
    return create_local_df(spark, rows, "item_id long, text string")


def test_reparameterised_items_match_only_with_consistent_substitutions(spark):
    texts = {
        1: f"{generate_text(50, 1)}. {QUESTION} {generate_text(50, 2)}",
        2: QUESTION.upper().replace(" ", "!!\n"),
        3: "Question: "
        + TEMPLATE.format(
            "Mary Ann", "Bob", "1,250.5", "twenty-five", "pounds", "Mary Ann"
        ),
        4: QUESTION.replace("over to", "straight over to"),
        5: TEMPLATE.format("Ann", "Bob", "7", "7", "grams", "Ann"),
        6: TEMPLATE.format("Ann", "Bob", "8", "5", "grams", "Bob"),
        7: TEMPLATE.format("Ann", "Ann", "8", "5", "grams", "Ann"),
        8: "How much of the flour does a baker need? " + generate_text(80, 3),
        9: "Alpha Beta 1 2 Gamma 3 kg, Delta 4, Epsilon. " * 20,
        10: TEMPLATE.format("Ann", "Bob", "8", "5", "grams", "Bob").replace(
            "How much", "So how much"
        ),
        11: TEMPLATE.format("Ann", "Bob", "8", "5", "grams", "Ann").replace(
            "How much", "So how much"
        ),
        12: " ".join(
            TEMPLATE.format(name, "Bob", n, "5", "grams", name)
            for n, name in enumerate(["Ann", "Eve"])
        ),
    }
    leaks = {
        row.doc_id: row
        for row in find_contamination(
            documents(spark, texts.items()), benchmark(spark)
        ).collect()
    }
    assert set(leaks) == {1, 2, 3, 4, 5, 11, 12}
    assert {doc_id for doc_id, row in leaks.items() if row.reparameterised} == {
        3,
        5,
        11,
        12,
    }
    assert {(row.item_id, row.coverage) for row in leaks.values()} == {(1, 1.0)}


def test_contamination_flag_depends_only_on_row_text(spark):
    rows = [
        (1, generate_text(30_000, 9) + " " + QUESTION),
        (2, QUESTION),
        (2, QUESTION),
        (None, QUESTION),
        (2, "no"),
    ]
    rows += make_edge_case_rows()
    docs = add_conflicting_columns(documents(spark, rows), "item_id coverage hash")
    flagged_df = flag_contamination(docs, benchmark(spark))
    assert collect_row_counts(
        flagged_df.select("doc_id", "text")
    ) == collect_row_counts(documents(spark, rows))
    assert collect_row_counts(
        flagged_df.select("contaminated", "n_items", "coverage", "item_id")
    ) == {
        (True, 1, 1.0, "mine"): 4,
        (False, 0, 0.0, "mine"): len(rows) - 4,
    }
    assert collect_row_counts(
        drop_contaminated(docs, benchmark(spark)).select("doc_id", "text")
    ) == collect_row_counts(documents(spark, rows[4:]))


def test_detects_short_items_and_items_without_whitespace(spark):
    short = "Which river runs through the old capital?"
    chinese = "小明有三个苹果，他给了小红两个，请问他现在还剩下几个苹果呢？"
    texts = {
        1: f"Quiz. {short.upper()} Guess!",
        2: short[:-9],
        3: f"题目：{chinese.replace('，', ',')}答案",
        4: chinese[:12],
    }
    items = benchmark(spark, [(1, short), (2, chinese), (None, "แมวกินปลา")])
    leaks = find_contamination(
        documents(spark, [*texts.items(), (5, "วันนี้แมวกินปลาอีก")]), items
    )
    assert set(collect_row_counts(leaks)) == {
        (1, 1, 1.0, False),
        (3, 2, 1.0, False),
        (5, None, 1.0, False),
    }


def test_shared_instruction_causes_no_false_positives_or_join_fan_out(
    spark, monkeypatch
):
    items = [f"{INSTRUCTION} {generate_text(3 + n % 20, n)}" for n in range(100)]
    items += [f"{INSTRUCTION} what is {n} times {n + 100} then" for n in range(100)]
    texts = [f"{INSTRUCTION} nothing {n}" for n in range(200)]
    texts += [
        items[0],
        items[19].removeprefix(INSTRUCTION),
        f"{INSTRUCTION} what is 777 times 888 then",
    ]
    candidate_counts = []
    original_attach = decontamination.attach

    def attach_spy(df, *args):
        candidate_counts.extend([df.count()] if "found" in df.columns else [])
        return original_attach(df, *args)

    monkeypatch.setattr(decontamination, "attach", attach_spy)
    flagged_df = flag_contamination(
        documents(spark, enumerate(texts)), benchmark(spark, enumerate(items))
    ).where("contaminated")
    assert set(collect_row_counts(flagged_df.select("doc_id", "n_items"))) == {
        (200, 1),
        (201, 1),
        (202, 100),
    }
    assert 3 <= sum(candidate_counts) < 10


def test_contamination_matches_brute_force(spark):
    rng = random.Random(4)
    names = ["Ann", "Bob", "Eve", "Max"]
    texts = []

    def make_words(n_words: int) -> list[str]:
        return ["".join(rng.choices("bcdfgklmnp", k=5)) for _ in range(n_words)]

    def make_clause(slot_idx: int) -> str:
        return " ".join([f"{{{slot_idx % 3}}}", *make_words(4)])

    templates = [
        " ".join([*make_words(n % 9 + 1), *map(make_clause, range(n % 6))])
        for n in range(24)
    ]
    templates = [
        f"{INSTRUCTION} {template}" if n % 5 == 0 else template
        for n, template in enumerate(templates)
    ]
    items = [template.format("Tom", "12 kg", "Ivy") for template in templates]
    for template in templates * 6:
        words = template.format(
            *rng.choice(
                [("Tom", "12 kg", "Ivy"), ("Ann", "7 miles", rng.choice(names))]
            )
        ).split()
        words = [
            rng.choice(names) if word.istitle() and rng.random() < 0.15 else word
            for word in words
        ]
        start = rng.randrange(2 * len(words))
        words[start : start + rng.choice([0, 1, 9])] = make_words(1)
        texts.append(" ".join(make_words(3) + words + make_words(3)))
    expected = {}
    for doc_id, text in enumerate(texts):
        for item_id in (
            idx
            for idx, item in enumerate(items)
            if set(item.split()) & set(text.split())
        ):
            coverage = max(
                brute_force.compute_leak_coverage(
                    text, items[item_id], items, use_slots
                )
                for use_slots in (False, True)
            )
            expected |= {(doc_id, item_id): coverage} if coverage else {}
    leaks = find_contamination(
        documents(spark, enumerate(texts)), benchmark(spark, enumerate(items))
    ).collect()
    assert {(row.doc_id, row.item_id): row.coverage for row in leaks} == pytest.approx(
        expected
    )
    assert 0.4 * len(texts) < len(expected) < 0.9 * len(texts)


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        drop_contaminated(
            documents(spark, [(1, QUESTION)]), benchmark(spark, [])
        ).count()
        == 1
    )
    assert drop_contaminated(documents(spark, []), benchmark(spark)).count() == 0


def test_detects_contamination_in_sample_corpus(spark, medium_dir):
    items = [
        text.casefold()
        for (text,) in read_stored_rows(medium_dir, "text", table="benchmark")
    ]
    expected_ids = {
        doc_id
        for doc_id, text in read_stored_rows(medium_dir)
        if any(item in text.casefold() for item in items)
    }
    flagged_rows = (
        queries.benchmark_leaks(spark, medium_dir).where("contaminated").collect()
    )
    assert expected_ids and {row.doc_id for row in flagged_rows} == expected_ids
