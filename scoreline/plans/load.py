"""Load stage: publish the dashboard tables from the transformed layer."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreline.plans import dashboard
from scoreline.session import scaled_shuffle_partitions
from scoreline.sources.layers import Layer
from scoreline.sources.rulebook import Rulebook
from scoreline.sources.schemas import TRANSFORMED_LAYER

# The transformed tables that each dashboard table is built from.
INPUTS = {"champions": ["teams", "main"], "scorers": ["scorers"], "general": ["main"]}
DATASETS = tuple(INPUTS)


def publish(
    transformed: Layer,
    outputs: Layer,
    rules: Rulebook,
    datasets: Sequence[str] = DATASETS,
) -> dict[str, DataFrame]:
    """Overwrite the dashboard tables and return DataFrames that read the written data.

    All input schemas are validated and logged before any table is overwritten.
    """
    inputs = transformed.read_all(
        {name for dataset in datasets for name in INPUTS[dataset]}, TRANSFORMED_LAYER
    )
    builders = {
        "champions": lambda: dashboard.champions(
            inputs["teams"], inputs["main"], rules
        ),
        "scorers": lambda: dashboard.rank_alltime_scorers(inputs["scorers"]),
        "general": lambda: inputs["main"],
    }
    with scaled_shuffle_partitions(*inputs.values()):
        return outputs.write_all(datasets, lambda dataset: builders[dataset]())


def show_preview(published: Mapping[str, DataFrame], rows: int = 20) -> None:
    """Print the countries with the most titles and the top scorers from the published tables."""
    dashboard.count_titles_per_country(published["general"]).orderBy(
        F.desc("total_titles"), "winner"
    ).show(rows)
    published["scorers"].orderBy("ranking", "player_name", "team_name").show(
        rows, truncate=40
    )


def load(transformed: Layer, outputs: Layer, rules: Rulebook) -> dict[str, DataFrame]:
    """Publish all dashboard tables and show a preview of them."""
    published = publish(transformed, outputs, rules)
    show_preview(published)
    return published
