"""Ordered text-matching rules: the matching rule with the lowest id supplies the value.

A rule matches text that equals (``exact``), starts with (``prefix``) or contains (``contains``) its literal
``fit_text``. A rule with ``only_initials`` matches only that team's rows, and no rule matches null.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from scoreline.functions.constants import constant_array
from scoreline.operators.joins import null_safe_join

MATCH_PREDICATES = {
    "exact": lambda text, pattern: text == pattern,
    "prefix": lambda text, pattern: text.startswith(pattern),
    "contains": lambda text, pattern: text.contains(pattern),
}

MAX_INLINE_RULES = 256


class RuleSet(ABC):
    """An ordered list of rules. ``text`` and ``initials`` name the columns to match against."""

    def __init__(self, table: DataFrame):
        self.table = table

    @abstractmethod
    def all_fits(
        self, df: DataFrame, text: str, initials: str | None = None
    ) -> DataFrame:
        """Return one row per input row and matching rule, with that rule's ``rule_id``."""

    @abstractmethod
    def with_first_fit(
        self, df: DataFrame, text: str, initials: str | None
    ) -> DataFrame:
        """Add a ``_rule`` struct with the first matching rule's ``rule_id`` and ``value``; null if none matches."""

    def with_rule_id(
        self, df: DataFrame, text: str, initials: str | None = None
    ) -> DataFrame:
        """Add the ``rule_id`` of the first matching rule; null if none matches."""
        return (
            self.with_first_fit(df, text, initials)
            .withColumn("rule_id", F.col("_rule.rule_id"))
            .drop("_rule")
        )

    def apply(
        self,
        df: DataFrame,
        text: str,
        initials: str | None = None,
        *,
        into: str,
        otherwise: Column | None = None,
    ) -> DataFrame:
        """Set the column ``into`` to the value of the first matching rule, falling back to ``otherwise``."""
        with_rule = self.with_first_fit(df, text, initials)
        return with_rule.withColumn(
            into, F.coalesce("_rule.value", F.lit(otherwise))
        ).drop("_rule")

    def rewrite(
        self, df: DataFrame, text: str, initials: str | None = None
    ) -> DataFrame:
        """Replace the text with its first matching rule's value in a single pass. Unmatched text is unchanged."""
        return self.apply(df, text, initials, into=text, otherwise=F.col(text))


class InlineRules(RuleSet):
    """A small rule set compiled into one expression, so applying it needs no join or shuffle."""

    def __init__(self, table: DataFrame, rules: Sequence[Row]):
        super().__init__(table)
        self._rules = sorted(
            (rule for rule in rules if rule.fit_kind in MATCH_PREDICATES),
            key=lambda r: r.rule_id,
        )

    @staticmethod
    def _fits(rule: Row, text: str, initials: str | None) -> Column:
        is_match = MATCH_PREDICATES[rule.fit_kind](F.col(text), rule.fit_text)
        if rule.only_initials is None:
            return is_match
        return (
            F.lit(False)
            if initials is None
            else (F.col(initials) == rule.only_initials) & is_match
        )

    def _first_position(self, text: str, initials: str | None) -> Column:
        """Return the 1-based position of the first matching rule.

        Exact rules that apply to all teams are looked up in a hash set. With one branch per rule, the generated
        method would be too large for the JVM to compile.
        """
        exact_texts = []
        branches = F.when(F.lit(False), None)
        for position, rule in enumerate(self._rules, start=1):
            is_global_exact = rule.fit_kind == "exact" and rule.only_initials is None
            exact_texts.append(rule.fit_text if is_global_exact else None)
            if not is_global_exact:
                branches = branches.when(self._fits(rule, text, initials), position)
        column = F.col(text)
        exact_position = F.when(
            column.isin(set(exact_texts) - {None}),
            F.array_position(constant_array(exact_texts, "string"), column),
        )
        return F.least(exact_position.cast("int"), branches)

    def all_fits(
        self, df: DataFrame, text: str, initials: str | None = None
    ) -> DataFrame:
        matched = df.filter(self._first_position(text, initials).isNotNull())
        return JoinedRules(self.table).all_fits(matched, text, initials)

    def with_first_fit(
        self, df: DataFrame, text: str, initials: str | None
    ) -> DataFrame:
        position = self._first_position(text, initials)
        dtypes = dict(self.table.dtypes)
        fields = (
            F.element_at(
                constant_array([rule[field] for rule in self._rules], dtypes[field]),
                position,
            ).alias(field)
            for field in ("rule_id", "value")
        )
        return df.withColumn("_rule", F.struct(*fields))


class JoinedRules(RuleSet):
    """A rule set of any size, applied with an equi-join between the rules and substrings of the distinct texts."""

    def _pieces(self, text: Column) -> Column:
        """Return every candidate join key (fit_kind, fit_text) that a rule matching the text could have."""

        def build_join_key(kind: str, substring: Column) -> Column:
            return F.struct(F.lit(kind).alias("fit_kind"), substring.alias("fit_text"))

        def build_substring_keys(length: Column) -> Column:
            starts = F.sequence(
                F.lit(1), F.greatest(F.length(text) - length + 1, F.lit(1))
            )
            return F.transform(
                starts,
                lambda start: build_join_key("contains", text.substr(start, length)),
            )

        prefix_lengths, substring_lengths = (
            F.lit(lengths).cast("array<int>")
            for lengths in self.table.agg(
                *(
                    F.collect_set(
                        F.when(F.col("fit_kind") == kind, F.length("fit_text"))
                    )
                    for kind in ("prefix", "contains")
                )
            ).first()
        )
        return F.array_distinct(
            F.concat(
                F.array(build_join_key("exact", text)),
                F.transform(
                    prefix_lengths,
                    lambda length: build_join_key("prefix", F.left(text, length)),
                ),
                F.flatten(F.transform(substring_lengths, build_substring_keys)),
            )
        )

    def all_fits(
        self, df: DataFrame, text: str, initials: str | None = None
    ) -> DataFrame:
        applies_to_team = F.isnull("only_initials")
        if initials is not None:
            applies_to_team |= F.col("only_initials") == F.col(initials)
        return (
            df.select("*", F.inline(self._pieces(F.col(text))))
            .join(self.table.drop("rule_set", "value"), ["fit_kind", "fit_text"])
            .filter(applies_to_team)
            .drop("fit_kind", "fit_text", "only_initials")
        )

    def with_first_fit(
        self, df: DataFrame, text: str, initials: str | None
    ) -> DataFrame:
        keys = [text] if initials is None else [text, initials]
        first_matches = (
            self.all_fits(df.select(keys).distinct(), text, initials)
            .groupBy(keys)
            .agg(F.min("rule_id").alias("rule_id"))
            .join(self.table.select("rule_id", "value"), "rule_id")
        )
        return null_safe_join(
            df,
            first_matches.select(*keys, F.struct("rule_id", "value").alias("_rule")),
            keys,
            "left",
        )


class LookupRules(RuleSet):
    """A large rule set. Exact rules, which drive its growth, are joined directly to the input so it is read once."""

    def __init__(self, table: DataFrame, patterns: RuleSet):
        super().__init__(table)
        self.patterns = patterns

    def all_fits(
        self, df: DataFrame, text: str, initials: str | None = None
    ) -> DataFrame:
        return JoinedRules(self.table).all_fits(df, text, initials)

    def _look_up(
        self, df: DataFrame, condition: str, keys: Mapping[str, str]
    ) -> DataFrame:
        """Set ``_rule`` to the first exact rule that matches on ``keys``, unless it already holds an earlier rule."""
        exact_rules = self.table.filter(
            f"fit_kind = 'exact' AND fit_text IS NOT NULL AND {condition}"
        )
        lookup = (
            exact_rules.groupBy(*keys)
            .agg(F.min(F.struct("rule_id", "value")))
            .toDF(*keys.values(), "_exact")
        )
        first_rule = F.least(
            F.when(F.isnotnull("_rule.rule_id"), F.col("_rule")), "_exact"
        )
        return (
            null_safe_join(df, lookup, list(keys.values()), "left")
            .withColumn("_rule", first_rule)
            .drop("_exact")
        )

    def with_first_fit(
        self, df: DataFrame, text: str, initials: str | None
    ) -> DataFrame:
        with_rule = self.patterns.with_first_fit(df, text, initials)
        with_rule = self._look_up(
            with_rule, "only_initials IS NULL", {"fit_text": text}
        )
        if initials is None:
            return with_rule
        return self._look_up(
            with_rule,
            "only_initials IS NOT NULL",
            {"fit_text": text, "only_initials": initials},
        )


class RuleTable:
    """A table of named rule sets. The matching strategy for each set is chosen by its size."""

    def __init__(
        self, table: DataFrame, value: str, max_inline: int = MAX_INLINE_RULES
    ):
        self._table = table.select(
            "rule_id",
            "rule_set",
            "fit_kind",
            "fit_text",
            "only_initials",
            F.col(value).alias("value"),
        )
        self._max_inline = max_inline
        self._all_rules = self._if_few(self._table)
        self._sets: dict[str, RuleSet] = {}

    def _if_few(self, table: DataFrame) -> list[Row] | None:
        head = table.take(self._max_inline + 1)
        return head if len(head) <= self._max_inline else None

    def _inline(self, table: DataFrame) -> InlineRules | None:
        rules = self._if_few(table)
        return None if rules is None else InlineRules(table, rules)

    def _compile(self, name: str) -> RuleSet:
        table = self._table.filter(F.col("rule_set") == name)
        if self._all_rules is not None:
            return InlineRules(
                table, [rule for rule in self._all_rules if rule.rule_set == name]
            )
        patterns = table.filter("fit_kind != 'exact'")
        return self._inline(table) or LookupRules(
            table, self._inline(patterns) or JoinedRules(patterns)
        )

    def rule_set(self, name: str) -> RuleSet:
        """Return the named rule set, which may be empty."""
        if name not in self._sets:
            self._sets[name] = self._compile(name)
        return self._sets[name]
