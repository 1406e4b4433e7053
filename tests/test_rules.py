"""Tests that ordered rules produce the same results whether applied as an inline expression or a join."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from scoreline import sql
from scoreline.catalog import all_queries
from scoreline.operators.rules import (
    MAX_INLINE_RULES,
    InlineRules,
    JoinedRules,
    RuleTable,
)
from scoreline.sources.schemas import NAME_RULES
from tests import hostile
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_rulebook,
    make_df,
    write_archive,
)

# Synthetic strings that include LIKE and regex wildcards and a character outside the Basic Multilingual Plane.
TEXTS = [
    "".join(chars)
    for length in range(4)
    for chars in itertools.product("a_%.\U0001d538", repeat=length)
]
NAME_CASES = [
    (text, initials) for text in [*TEXTS, None] for initials in ("ALB", "BOR", None)
]
MATCH_PREDICATES = {
    "exact": str.__eq__,
    "prefix": str.startswith,
    "contains": str.__contains__,
    "suffix": lambda *_: False,
}

_rng = random.Random(5)
RULES = [
    (
        rule_id,
        "player",
        _rng.choice(list(MATCH_PREDICATES)),
        pattern,
        _rng.choice([None, None, "ALB"]),
        f"name {rule_id}",
    )
    for rule_id, pattern in enumerate([*_rng.choices(TEXTS[1:45], k=40), ""])
]


def get_matching_rule_ids(name, initials):
    return [
        rule_id
        for rule_id, _, match_type, pattern, rule_initials, _ in RULES
        if name is not None
        and MATCH_PREDICATES[match_type](name, pattern)
        and rule_initials in (None, initials)
    ]


@pytest.fixture(
    scope="module", params=["inline", "exact rules joined", "all rules joined"]
)
def rules(request, spark):
    rules_df = make_df(
        spark,
        NAME_RULES,
        [*reversed(RULES), (-1, "team", "prefix", "", None, "another set")],
    )
    max_inline = {
        "inline": len(RULES),
        "exact rules joined": len(RULES) - 1,
        "all rules joined": 10,
    }[request.param]
    rule_set = RuleTable(rules_df, "new_name", max_inline).rule_set("player")
    patterns = rule_set if request.param == "inline" else rule_set.patterns
    assert isinstance(
        patterns, JoinedRules if request.param == "all rules joined" else InlineRules
    )
    return rule_set


@pytest.fixture(scope="module")
def names(spark):
    return make_df(spark, "name string, initials string", NAME_CASES * 2)


def test_rewrite_applies_matching_rule_with_lowest_id(rules, names):
    expected = [
        (next((f"name {i}" for i in get_matching_rule_ids(*row)), row[0]), row[1])
        for row in NAME_CASES
    ]
    assert_rows(rules.rewrite(names, "name", "initials"), expected * 2)


def test_finds_all_matching_rules(rules, names):
    expected = [
        (*row, rule_id) for row in NAME_CASES for rule_id in get_matching_rule_ids(*row)
    ]
    assert_rows(rules.all_fits(names, "name", "initials"), expected * 2)


def test_team_scoped_rule_does_not_match_names_without_team(rules, names):
    expected = [
        (name, initials, min(get_matching_rule_ids(name, None), default=None))
        for name, initials in NAME_CASES
    ]
    assert_rows(rules.with_rule_id(names, "name"), expected * 2)


def test_rewrites_name_once_and_replaces_placeholders_only_if_no_rule_matches(spark):
    rulebook = make_rulebook(
        spark,
        ("player", "exact", "A", None, "B?"),
        ("player", "prefix", "B", None, "C"),
    )
    # Synthetic garbled names.
    players_df = make_df(
        spark, "player_name string", [("A",), ("BO?",), ("X??Y",), (None,)]
    )
    normalized_df = rulebook.unify_player_names(
        players_df.withColumn("team_initials", F.lit("ALB"))
    )
    assert_rows(
        normalized_df.select("player_name"), [("B?",), ("C",), ("XCCY",), (None,)]
    )


def test_empty_rule_set_is_noop(spark):
    teams_df = make_df(
        spark, "team_name string, team_initials string", [("Alba", "ALB"), (None, None)]
    )
    assert_rows(
        make_rulebook(spark).repair_team_names(teams_df),
        [("Alba", "ALB"), (None, None)],
    )


@pytest.mark.parametrize("n_rules", [MAX_INLINE_RULES, MAX_INLINE_RULES + 1])
def test_queries_match_sql_at_and_above_inline_rule_limit(spark, tmp_path, n_rules):
    tables = hostile.generate_tables(seed=3, n_matches=100)
    rule_specs = itertools.product(MATCH_PREDICATES, hostile.PLAYERS[6:], hostile.TEAMS)
    n_rules += sum(rule["rule_set"] != "player" for rule in tables["name_rules"])
    for rule_id, (match_type, name, team) in zip(
        range(len(tables["name_rules"]), n_rules), rule_specs
    ):
        rule = (rule_id, "player", match_type, name, team, f"No. {rule_id}")
        tables["name_rules"].append(dict(zip(NAME_RULES.names, rule)))
    assert len(tables["name_rules"]) == n_rules

    root = write_archive(tmp_path, **tables)
    for name in (
        "transform_edition_scorers",
        "load_champion_next_edition",
        "name_rule_usage",
    ):
        assert (
            assert_matches_sql(
                all_queries()[name](spark, root), root, sql.load_statement(name)
            )
            > 0
        )
