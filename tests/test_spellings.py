"""Tests for inferring spelling variants from the data. All names, including garbled ones, are synthetic."""

from __future__ import annotations

import random

from scoreline import sql
from scoreline.names import queries, spellings
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_archive_df,
    make_player_line,
    make_rulebook,
    write_archive,
)


def test_suggested_rules_repair_unambiguous_names_and_are_not_suggested_again(spark):
    names = [
        "MÖRIĆ",
        "M�RI?",
        "M�RI?",
        "DÜN",
        "D?N",
        "BÄR",
        "BÖR",
        "B?R",
        "ZÖRN",
        "Z?RN",
    ]
    lines_df = make_archive_df(
        spark,
        "player_lines",
        [make_player_line(1, "ALB", name) for name in names]
        + [make_player_line(1, "BOR", "D?N")],
    )
    existing_rules = [
        ("player", "exact", "DÜN", None, "Jan DUN"),
        ("player", "exact", "Z?RN", None, "ZORN"),
    ]

    suggested_rules = sorted(
        spellings.suggest_rules(
            lines_df, make_rulebook(spark, *existing_rules)
        ).collect()
    )
    assert suggested_rules == [
        (2, "player", "exact", "M�RI?", "ALB", "MÖRIĆ"),
        (3, "player", "exact", "D?N", "ALB", "Jan DUN"),
    ]

    extended_rulebook = make_rulebook(
        spark, *existing_rules, *(rule[1:] for rule in suggested_rules)
    )
    assert spellings.suggest_rules(lines_df, extended_rulebook).collect() == []


def test_links_names_one_edit_apart_regardless_of_position_or_length(spark):
    stem = "KOVAR" * 400
    variants = [f"A{stem}A", f"A{stem}", f"B{stem}", f"B{stem[:999]}{stem[1000:]}"]
    lines = [
        make_player_line(1, "ALB", name, shirt_number=9)
        for name in [*variants, f"C{stem}CC"]
    ]
    lines += [
        make_player_line(1, "ALB", f"D{stem}", shirt_number=10),
        make_player_line(1, "BOR", f"E{stem}", shirt_number=9),
    ]
    groups_df = spellings.group_player_spellings(
        make_archive_df(spark, "player_lines", lines)
    )
    assert_rows(
        groups_df, [("ALB", 9, name, min(variants), len(variants)) for name in variants]
    )


def make_cyrillic_player_rows(
    n_names: int, alphabet: str, length: int, most_marks: int
) -> list[dict]:
    """Generate player lines with fixed-length names, adding a garbled copy of every fifth name."""
    rng = random.Random(n_names)
    names = [rng.choices(alphabet, k=length) for _ in range(n_names)]
    for name in names[::5]:
        garbled_positions = rng.sample(range(length), rng.randint(1, most_marks))
        names.append(
            [
                rng.choice("?�") if i in garbled_positions else char
                for i, char in enumerate(name)
            ]
        )
    return [make_player_line(1, "ALB", "".join(name)) for name in names]


def test_repair_matches_sql_for_shared_blocking_key_and_any_placeholder_count(
    spark, tmp_path
):
    root = write_archive(
        tmp_path, player_lines=make_cyrillic_player_rows(600, "АБ", 9, most_marks=9)
    )
    assert (
        assert_matches_sql(
            queries.garbled_name_repair(spark, root),
            root,
            sql.load_statement("garbled_name_repair"),
        )
        > 0
    )


def test_candidate_pairs_scale_linearly_for_shared_blocking_key(spark, monkeypatch):
    pair_counts = []
    candidate_pairs = spellings.candidate_pairs

    def candidate_pairs_spy(*args):
        pair_counts.append(candidate_pairs(*args).count())
        return candidate_pairs(*args)

    monkeypatch.setattr(spellings, "candidate_pairs", candidate_pairs_spy)
    for n_names in (1_000, 10_000):
        lines = make_cyrillic_player_rows(n_names, "АБВГДЕИКЛМНОРСТ", 14, most_marks=3)
        spellings.find_garbled_name_repairs(
            make_archive_df(spark, "player_lines", lines)
        )
    assert pair_counts[0] >= 200 and pair_counts[1] <= 11 * pair_counts[0]
