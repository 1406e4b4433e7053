"""Transform stage: build the edition, team and scorer tables from the raw layer."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame

from scoreline.plans.editions import edition_table
from scoreline.plans.scorers import edition_scorers, goal_lines_at_hand
from scoreline.plans.standings import team_standings
from scoreline.session import scaled_shuffle_partitions
from scoreline.sources.layers import Layer
from scoreline.sources.rulebook import Rulebook
from scoreline.sources.schemas import RAW_LAYER

# The raw datasets that each table is built from.
INPUTS = {
    "main": ["editions"],
    "teams": ["match_results", "editions"],
    "scorers": ["player_lines", "match_results", "editions"],
}
DATASETS = tuple(INPUTS)


def transform(
    raw: Layer,
    transformed: Layer,
    rules: Rulebook,
    datasets: Sequence[str] = DATASETS,
    *,
    repaired: bool = False,
) -> dict[str, DataFrame]:
    """Overwrite the transformed tables and return DataFrames that read the written data.

    All input schemas are validated and logged before any table is overwritten. ``repaired`` selects the
    tiebreak logic for the team table; see ``standings.build_result_columns``.
    """
    inputs = raw.read_all(
        {name for dataset in datasets for name in INPUTS[dataset]}, RAW_LAYER
    )
    return transform_tables(inputs, transformed, rules, datasets, repaired=repaired)


def transform_tables(
    inputs: Mapping[str, DataFrame],
    transformed: Layer,
    rules: Rulebook,
    datasets: Sequence[str] = DATASETS,
    *,
    repaired: bool = False,
) -> dict[str, DataFrame]:
    """Like ``transform``, but take the raw datasets as DataFrames instead of reading them from a layer."""
    builders = {
        "main": edition_table,
        "teams": partial(team_standings, repaired=repaired),
        "scorers": edition_scorers,
    }
    tables = {name: df for name, df in inputs.items() if name != "player_lines"}

    def build_table(dataset: str) -> DataFrame:
        return builders[dataset](*(tables[name] for name in INPUTS[dataset]), rules)

    with scaled_shuffle_partitions(*tables.values()), ExitStack() as stack:
        if "scorers" in datasets:
            tables["player_lines"] = stack.enter_context(
                goal_lines_at_hand(inputs["player_lines"])
            )
        return transformed.write_all(datasets, build_table)
