"""Entity resolution for players, since the archive has no player id.

Lines are aggregated into stints: one row per spelling, shirt number, team, competition and year.
Stints can resolve to one person only within the same *family*: the same surname after correcting encoding errors and
typos, in the same team lineage, with no long gap in between. Within a family, given names disambiguate
namesakes, and a missing given name is imputed from related stints, provided that those agree. Players who go
by different given names are therefore never merged. Stints are never compared pairwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from scoreline.functions import events, spelling
from scoreline.names.spellings import group_surname_typos
from scoreline.operators.graph import with_component_id
from scoreline.operators.groups import (
    repartition_by_keys,
    apply_with_skew_handling,
    allow_copartitioned_joins,
)
from scoreline.operators.joins import null_safe_join, with_group_aggregates
from scoreline.operators.lines import LINE_KEY, PLAYER_KEY, SIDE_KEY, with_event_counts
from scoreline.operators.matches import filter_not_null, filter_with_match_id, sides
from scoreline.operators.ranking import dense_rank_by_count, mode_per_group
from scoreline.session import scaled_shuffle_partitions
from scoreline.sources.rulebook import Rulebook
from scoreline.sources.workspace import materialize

# A surname that reappears in a team after a longer gap than this is treated as a different person.
MAX_GAP_YEARS = 12

# Two shirt numbers in one squad imply two people. Below this share of a family's squads, they count as a data error.
MIN_NAMESAKE_SHARE = 0.1

# Matches a suffix after the surname: a full name in parentheses, "JR" or "SR".
_NAME_SUFFIX_PATTERN = r"(?s) (?:\(.*|[JS]R\.? *)\z"

# Matches an abbreviation before the surname, such as "TH.", and captures its initial in group 1.
_ABBREVIATION_PATTERN = r"(?<![^ .])([^ .])[^ .]*+\.(?=[ .]*+[^ .])"

_SHIRT_KEY = ["lineage", "shirt"]
_SURNAME_KEY = ["lineage", "surname"]
_SURNAME_SHIRT_KEY = [*_SURNAME_KEY, "shirt"]
_PERSON_KEY = [*_SURNAME_KEY, "era", "distinction"]


def _match_year() -> Column:
    """Return the kickoff year, falling back to the edition year, which is more often wrong."""
    return F.coalesce(F.year("kickoff"), "edition_year")


def build_team_lineages(matches: DataFrame, rules: Rulebook) -> DataFrame:
    """Map each ``team_code`` (uppercase initials) to its ``lineage`` and that lineage's latest ``team_name``.

    A lineage is a connected component of codes linked by shared names, after repairing names and merging former states.
    """
    normalized = rules.merge_successors(
        rules.repair_team_names(sides(filter_with_match_id(matches)))
    )
    labels = materialize(
        filter_not_null(normalized, "team_initials")
        .groupBy(
            F.upper("team_initials").alias("team_code"),
            F.trim("team_name").alias("name"),
        )
        .agg(F.max(_match_year()).alias("last_year"), F.count("*").alias("n_sides"))
        .filter("name != ''"),
        "labels",
    )
    lineages = with_group_aggregates(
        with_component_id(
            labels, "team_code", labels.select("team_code", F.upper("name"))
        ),
        ["group_id"],
        lineage=F.min("team_code"),
        team_name=F.max(F.struct("last_year", "n_sides", "name"))["name"],
    )
    return lineages.select("team_code", "lineage", "team_name").distinct()


def _build_stints(
    lines: DataFrame, matches: DataFrame, lineages: DataFrame
) -> DataFrame:
    """Aggregate lines into stints with lineage and goals. Each goal is counted once, even if its match is unknown."""

    def aggregate_stints(lines: DataFrame, team_sheets: DataFrame) -> DataFrame:
        year = F.coalesce("match_year", "year_received").alias("year")
        return (
            with_event_counts(
                lines, {"goals": events.GOALS, "penalty_goals": [events.PENALTY_GOAL]}
            )
            .join(team_sheets, SIDE_KEY)
            .groupBy(
                *PLAYER_KEY, "lineage", "team_name", "shirt", "competition_id", year
            )
            .agg(
                F.count("*").alias("n_lines"),
                *(F.sum(name).alias(name) for name in ("goals", "penalty_goals")),
            )
        )

    match_metadata = (
        filter_with_match_id(matches)
        .groupBy("match_id")
        .agg(
            F.min("competition_id").alias("competition_id"),
            F.min(_match_year()).alias("match_year"),
        )
    )
    lines = filter_not_null(lines, "match_id", "player_name").selectExpr(
        *LINE_KEY,
        "IF(shirt_number > 0, shirt_number, NULL) AS shirt",
        "year(received_at) AS year_received",
    )
    team_sheets = materialize(
        null_safe_join(
            lines.select(SIDE_KEY).distinct(), match_metadata, ["match_id"], "left"
        )
        .withColumn("team_code", F.upper("team_initials"))
        .join(lineages, "team_code", "left")
        .withColumn("lineage", F.coalesce("lineage", "team_code"))
        .drop("team_code"),
        "sheets",
    )
    # Wrap the initials in a struct to make the join key null-safe.
    wrapped = (
        df.withColumn("team_initials", F.struct("team_initials"))
        for df in (lines, team_sheets)
    )
    stints = apply_with_skew_handling(aggregate_stints, ["team_initials"], *wrapped)
    return stints.withColumn("team_initials", F.col("team_initials.team_initials"))


def _with_name_parts(stints: DataFrame, rules: Rulebook) -> DataFrame:
    """Add the normalized name as ``plain_name``, and its ``surname`` and ``givens`` with accents stripped.

    Abbreviated given names are reduced to initials. A surname that is ``garbled`` or had accents also gets a ``skeleton``.
    """
    normalized = rules.unify_player_names(
        stints.withColumn("raw_name", F.col("player_name"))
    )
    cleaned = normalized.withColumn(
        "plain_name", F.regexp_replace(F.upper("player_name"), _NAME_SUFFIX_PATTERN, "")
    )
    tokens = spelling.pieces(
        F.regexp_replace("plain_name", _ABBREVIATION_PATTERN, "$1.")
    )
    last_token = F.try_element_at("pieces", F.lit(-1))
    is_garbled = spelling.is_garbled(last_token).eqNullSafe(True)
    # The normalized names already have a C in place of every lost Ć.
    skeleton = spelling.skeleton(F.replace(last_token, F.lit("Ć"), F.lit("C")))
    name_parts = {
        "surname": spelling.without_accents(last_token),
        "givens": F.transform(
            F.expr("slice(pieces, 1, greatest(size(pieces) - 1, 0))"),
            spelling.without_accents,
        ),
        "garbled": is_garbled,
        "skeleton": F.when(is_garbled | spelling.has_non_ascii(last_token), skeleton),
    }
    return cleaned.withColumn("pieces", tokens).withColumns(name_parts).drop("pieces")


def _with_repaired_surname(stints: DataFrame) -> DataFrame:
    """Replace each garbled surname with the most frequent intact one that has the same lineage and skeleton."""
    join_keys = ["lineage", "skeleton"]
    repairs = mode_per_group(
        stints.filter("skeleton IS NOT NULL AND NOT garbled"), join_keys, "surname"
    )
    repaired = (
        stints.filter("garbled")
        .join(repairs.withColumnRenamed("surname", "intact"), join_keys, "left")
        .withColumn("surname", F.coalesce("intact", "surname"))
    )
    return stints.filter("NOT garbled").union(
        materialize(repaired.select(stints.columns), "repaired")
    )


def _with_typos_corrected(stints: DataFrame) -> DataFrame:
    """Group names that share a shirt number and are one edit apart, and assign them the surname with the most lines.

    A stint without a shirt number is corrected only if its surname gets the same correction for every shirt number.
    """
    stints_with_shirt = filter_not_null(stints, *_SHIRT_KEY, "surname")
    names = stints_with_shirt.select(*_SHIRT_KEY, "plain_name", "surname", "n_lines")
    names = names.toDF(
        "team_initials", "shirt_number", "player_name", "surname", "n_lines"
    )
    variants = group_surname_typos(names, "n_lines").withColumnsRenamed(
        {"team_initials": "lineage", "shirt_number": "shirt"}
    )
    variants = materialize(variants, "variants")
    most_frequent = F.expr("min(struct(-n_lines, surname)).surname")
    typos = with_group_aggregates(variants, ["group_id"], mended=most_frequent).filter(
        "mended != surname"
    )
    typos = materialize(typos.select(*_SURNAME_SHIRT_KEY, "mended"), "slips")

    affected = (
        stints_with_shirt.select(_SURNAME_SHIRT_KEY)
        .join(typos, _SURNAME_KEY, "left_semi")
        .join(typos, _SURNAME_SHIRT_KEY, "left")
    )
    corrected_surname = F.coalesce("mended", "surname")
    is_unambiguous = F.min(F.xxhash64(corrected_surname)) == F.max(
        F.xxhash64(corrected_surname)
    )
    null_shirt_corrections = affected.groupBy(_SURNAME_KEY).agg(
        F.when(is_unambiguous, F.max("mended")).alias("mended")
    )
    corrections = materialize(
        typos.unionByName(null_shirt_corrections, allowMissingColumns=True), "mendings"
    )
    return (
        null_safe_join(stints, corrections, _SURNAME_SHIRT_KEY, "left")
        .withColumn("surname", corrected_surname)
        .drop("mended")
    )


def _with_given_name(stints: DataFrame) -> DataFrame:
    """Add the player's preferred ``given`` name. Of several, pick one that appears alone with the same shirt number.

    Fall back to one whose initial appears alone, and then to the first.
    """
    multiple_givens = materialize(
        stints.filter("size(givens) > 1")
        .select(*_SURNAME_SHIRT_KEY, "givens")
        .distinct(),
        "givens",
    )
    names_then_initials = F.expr(
        "concat(givens, transform(givens, name -> left(name, 1)))"
    )
    candidates = multiple_givens.select(
        "*", F.posexplode(names_then_initials).alias("at", "form")
    )
    single_givens = stints.filter("size(givens) = 1").select(
        *_SURNAME_SHIRT_KEY, F.get("givens", 0).alias("form")
    )
    preferred = (
        null_safe_join(single_givens, candidates, [*_SURNAME_SHIRT_KEY, "form"])
        .groupBy(*_SURNAME_SHIRT_KEY, "givens")
        .agg(F.min("at").alias("at"))
    )
    joined = null_safe_join(
        stints,
        materialize(preferred, "in-use"),
        [*_SURNAME_SHIRT_KEY, "givens"],
        "left",
    )
    return joined.withColumn(
        "given", F.expr("get(givens, nvl(try_mod(at, size(givens)), 0))")
    ).drop("at", "givens")


def _surname_window(*keys: str) -> WindowSpec:
    """Return a window partitioned by surname, lineage and ``keys``. Surname comes first, as it sorts with fewer ties."""
    return Window.partitionBy("surname", "lineage", *keys)


def _has_at_most_one_value(value: Column, window: WindowSpec) -> Column:
    """Check whether the window has at most one distinct non-null value."""
    value_hash = F.when(value.isNotNull(), F.xxhash64(value))
    return F.min(value_hash).over(window).eqNullSafe(F.max(value_hash).over(window))


def _initial(col_name: str) -> Column:
    return F.left(col_name, F.lit(1))


def _has_single_shirt(window: WindowSpec) -> Column:
    return F.min("shirt").over(window).eqNullSafe(F.max("shirt").over(window))


def _given_names_agree(window: WindowSpec) -> Column:
    return _has_at_most_one_value(_initial("given"), window) & _has_at_most_one_value(
        F.when(F.length("given") > 1, F.col("given")), window
    )


def _with_era(stints: DataFrame) -> DataFrame:
    """Add ``era``: the start year of the period in which the surname appears in the lineage without a long gap.

    Nearly all surnames unambiguously belong to one person, and are flagged as ``plain``.
    """
    window = _surname_window()
    year_span = F.zeroifnull(
        F.max("year").over(window).cast("bigint") - F.min("year").over(window)
    )
    is_unambiguous = (
        _given_names_agree(window)
        & _has_single_shirt(window)
        & (year_span <= MAX_GAP_YEARS)
    )
    with_years = stints.withColumns(
        {
            "plain": is_unambiguous,
            "years": F.sort_array(F.collect_set("year").over(window)),
        }
    )
    era_starts_sql = f"filter(years, (y, i) -> i = 0 OR bigint(y) - get(years, i - 1) > {MAX_GAP_YEARS})"
    return with_years.withColumn(
        "era",
        F.expr(f"array_max(filter({era_starts_sql}, y -> y <= year OR year IS NULL))"),
    ).drop("years")


def _disambiguate_namesakes(stints: DataFrame) -> DataFrame:
    """Add ``distinction``, which identifies a person within a family by given name or, if needed, by shirt number."""

    def infer_given_name(*keys: str) -> Column:
        window = _surname_window("era", *keys)
        return F.when(_given_names_agree(window), F.max("given").over(window))

    family_window = _surname_window("era")
    squad_window = _surname_window("era", "competition_id", "year")
    is_first_in_squad = F.row_number().over(squad_window.orderBy("year")) == 1
    imputed = (
        stints.withColumn(
            "two_shirts",
            F.when(is_first_in_squad, (~_has_single_shirt(squad_window)).cast("int")),
        )
        .withColumn("by_competition", infer_given_name("competition_id"))
        .withColumn(
            "has_namesakes",
            F.avg("two_shirts").over(family_window) >= MIN_NAMESAKE_SHARE,
        )
        .withColumn(
            "by_family", F.when(_has_single_shirt(family_window), infer_given_name())
        )
        .withColumn("by_shirt", F.when(F.isnotnull("shirt"), infer_given_name("shirt")))
        .withColumn(
            "borrowed",
            F.expr(
                "coalesce(by_shirt, given, IF(has_namesakes, NULL, by_competition), by_family)"
            ),
        )
        # Imputation never changes an initial, so all given names with this initial are in the same window partition.
        .withColumn("initial", _initial("borrowed"))
        .withColumn("in_full", infer_given_name("initial"))
    )
    distinction = F.expr(
        "coalesce(in_full, borrowed, IF(has_namesakes, string(shirt), NULL)) AS distinction"
    )
    return imputed.select(*stints.columns, distinction)


def _with_person_key(stints: DataFrame) -> DataFrame:
    """Add the ``_PERSON_KEY`` columns in one shuffle. ``era`` and ``distinction`` are null for unambiguous surnames."""
    disambiguated = _disambiguate_namesakes(
        _with_era(repartition_by_keys(stints, _SURNAME_KEY))
    )
    return disambiguated.withColumns(
        {name: F.when(~F.col("plain"), F.col(name)) for name in ("era", "distinction")}
    )


def _choose_display_name(person_window: WindowSpec) -> Column:
    """Pick a person's display name, preferring in order: intact, with a given name, unabbreviated, most frequent."""
    name = F.trim("player_name")
    sort_keys = [
        ~spelling.is_garbled(name),
        F.size(spelling.pieces(name)) == 2,
        ~name.contains("."),
        F.col("n_lines"),
    ]
    return F.max(F.struct(*sort_keys, name.alias("name"))).over(person_window)["name"]


def link_people(lines: DataFrame, matches: DataFrame, rules: Rulebook) -> DataFrame:
    """Return one row per person, team and raw spelling, with that spelling's years and goals and the person's totals.

    A spelling shared by several people has a row for each of them.
    """
    with scaled_shuffle_partitions(lines):
        lineages = materialize(build_team_lineages(matches, rules), "lineages")
        stints = _with_name_parts(_build_stints(lines, matches, lineages), rules)
        with allow_copartitioned_joins(lines.sparkSession):
            # This sort order improves compression, both here and in downstream shuffles.
            stints = materialize(
                stints.sortWithinPartitions(*_SURNAME_KEY, "raw_name"), "stints"
            )
        stints = _with_person_key(
            _with_given_name(_with_typos_corrected(_with_repaired_surname(stints)))
        )
    spellings = stints.groupBy(
        *_PERSON_KEY, "team_name", "team_initials", "raw_name", "player_name"
    ).agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        *(F.sum(name).alias(name) for name in ("n_lines", "goals", "penalty_goals")),
    )
    person_window = _surname_window("era", "distinction")
    person_cols = {
        "person_id": F.md5(F.to_json(F.struct(*_PERSON_KEY))),
        "person_name": _choose_display_name(person_window),
        "person_goals": F.sum("goals").over(person_window),
    }
    return spellings.withColumns(person_cols).selectExpr(
        "person_id",
        "person_name",
        "team_name",
        "team_initials",
        "raw_name AS player_name",
        "first_year",
        "last_year",
        "n_lines",
        "goals",
        "penalty_goals",
        "person_goals",
    )


def rank_scorers(people: DataFrame) -> DataFrame:
    """Dense-rank the scorers in the output of ``link_people`` by total goals."""
    totals = (
        people.filter("person_goals > 0")
        .groupBy("person_id", "person_name", "team_name")
        .agg(
            F.min("first_year").alias("first_year"),
            F.max("last_year").alias("last_year"),
            F.count("*").alias("n_spellings"),
            F.sum("goals").alias("total_goals"),
            F.sum("penalty_goals").alias("total_penalty_goals"),
        )
    )
    return dense_rank_by_count(materialize(totals, "totals"), "total_goals", "ranking")
