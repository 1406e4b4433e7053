"""Test the prefix-filtered contamination join against a brute-force sliding-window reference."""

from __future__ import annotations

import random
from math import ceil

import pytest

from scoreline.llm import bloom, queries
from scoreline.llm.decontamination import find_contamination
from scoreline.sql import load_statement
from tests.llm.support import make_corpus_df, documents, numbered, random_text, query
from tests.support import assert_rows

REPORT_COLUMNS = ("doc_id", "n_words", "n_hit", "items", "contaminated")


def reference_contamination(
    text: str, items: dict, window_words: int, containment: float
) -> tuple:
    words = text.split()
    hit_positions = set()
    matched_items = set()
    for item_id, item_text in items.items():
        item_words = item_text.split()
        window_size = min(window_words, len(item_words))
        shingle_size = min(2, window_size)
        offsets = range(window_size - shingle_size + 1)
        for item_start in range(len(item_words) - window_size + 1):
            for doc_start in range(len(words) - window_size + 1):
                n_shared = sum(
                    words[doc_start + i :][:shingle_size]
                    == item_words[item_start + i :][:shingle_size]
                    for i in offsets
                )
                if n_shared >= ceil(containment * len(offsets)):
                    hit_positions.update(range(doc_start, doc_start + window_size))
                    matched_items.add(str(item_id))
    return (
        len(words),
        len(hit_positions),
        tuple(sorted(matched_items)),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


def collect_report_rows(report_df) -> list[tuple]:
    return [
        (*row[:3], tuple(row[3]), row[4])
        for row in report_df.select(*REPORT_COLUMNS).orderBy(*REPORT_COLUMNS).collect()
    ]


@pytest.mark.parametrize(
    ("containment", "filter_cells"),
    [(1.0, bloom.MAX_CELLS), (0.75, bloom.MAX_CELLS), (1.0, 1)],
)
def test_matches_brute_force_on_small_vocabulary(
    spark, as_on_a_cluster, monkeypatch, containment, filter_cells
):
    monkeypatch.setattr(bloom, "MAX_CELLS", filter_cells)
    rng = random.Random(5)
    items = {
        i: " ".join(rng.choices("abcd", k=rng.randint(4, 9))) for i in range(12)
    } | {20: "e", 21: "f a"}
    texts = [
        " ".join(rng.choices("abcdef", [30, 30, 30, 30, 1, 2], k=rng.randint(0, 50)))
        for _ in range(80)
    ]
    docs = numbered(spark, texts)
    benchmark = make_corpus_df(spark, "benchmark", items.items())
    result = find_contamination(
        docs, benchmark, window_words=5, shingle_words=2, containment=containment
    )
    assert collect_report_rows(result) == [
        (i, *reference_contamination(text, items, 5, containment))
        for i, text in enumerate(texts)
    ]


def test_tokenization_threshold_and_edge_case_rows(spark):
    item_text = random_text(1, 13)
    items = [
        (7, item_text),
        (7, item_text),
        (10, item_text),
        (None, "nameless item"),
        (8, None),
        (9, "?!"),
        (11, "Élan 42"),
    ]
    rows = [
        (None, "a NAMELESS_item"),
        (1, f"{random_text(2, 247)} {item_text}"),
        (2, f"{item_text} {random_text(2, 248)}"),
        (3, item_text.rsplit(" ", 1)[0]),
        (4, None),
        (5, ""),
        (6, "ÉLAN, 42"),
        (6, "ÉLAN, 42"),
        (6, "élan 42"),
        (7, f"{'filler ' * 300_000}{item_text}"),
    ]
    assert collect_report_rows(
        find_contamination(
            documents(spark, rows), make_corpus_df(spark, "benchmark", items)
        )
    ) == [
        (None, 3, 2, (), True),
        (1, 260, 13, ("10", "7"), True),
        (2, 261, 13, ("10", "7"), False),
        (3, 12, 0, (), False),
        (4, 0, 0, (), False),
        (5, 0, 0, (), False),
        (6, 2, 0, (), False),
        (6, 2, 2, ("11",), True),
        (6, 2, 2, ("11",), True),
        (7, 300_013, 13, ("10", "7"), False),
    ]


def test_window_repeated_on_both_sides_avoids_join_explosion(spark):
    repeated_text = "la " * 50_000
    result = find_contamination(
        numbered(spark, [repeated_text]),
        make_corpus_df(spark, "benchmark", [(1, repeated_text), (2, "la")]),
    )
    assert collect_report_rows(result) == [(0, 50_000, 50_000, ("1", "2"), True)]


def test_empty_tables(spark):
    empty_benchmark, single_item_benchmark = (
        make_corpus_df(spark, "benchmark", rows) for rows in ([], [(1, "a b")])
    )
    assert collect_report_rows(
        find_contamination(numbered(spark, ["a b"]), empty_benchmark)
    ) == [(0, 2, 0, (), False)]
    assert (
        collect_report_rows(
            find_contamination(numbered(spark, []), single_item_benchmark)
        )
        == []
    )


def test_query_matches_reference_sql(spark, sample_archive):
    expected = query(sample_archive, load_statement("benchmark_contamination"))
    assert any(row[-1] for row in expected)
    assert_rows(queries.benchmark_contamination(spark, sample_archive), expected)
