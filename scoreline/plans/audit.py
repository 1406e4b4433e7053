"""Read-only audits of stage outputs: file statistics, column profiles and control totals."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from scoreline.functions.outcomes import CHAMPION
from scoreline.sources import storage
from scoreline.sources.layers import Lake, Layer
from scoreline.sources.schemas import TEXT, column_named

log = logging.getLogger(__name__)

# Goal count columns for each layer and dataset in the pipeline.
GOAL_COLUMNS = {
    "raw": {
        "editions": ["goals_scored"],
        "match_results": ["home_team_goals", "away_team_goals"],
        "player_lines": [],
    },
    "transformed": {
        "main": ["goals_scored"],
        "teams": ["team_goals"],
        "scorers": ["total_goals"],
    },
    "outputs": {
        "general": ["goals_scored"],
        "champions": ["team_goals"],
        "scorers": ["total_goals"],
    },
}


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _sum_or_zero(column: str | Column) -> Column:
    return F.zeroifnull(F.sum(column))


def _total_goals(layer_name: str, dataset: str) -> Column:
    totals = [_sum_or_zero(column) for column in GOAL_COLUMNS[layer_name][dataset]]
    return F.lit(sum(totals) if totals else None).cast("bigint").alias("total_goals")


def _discover_datasets(layer: Layer) -> list[str]:
    datasets = layer.datasets()
    if not datasets:
        raise FileNotFoundError(f"No datasets below {storage.redact_path(layer.root)}")
    return datasets


def get_layer_file_stats(layer: Layer) -> DataFrame:
    """Return the data file count and total size of each dataset in a layer, without opening the files."""
    files_df = _union_by_name(
        layer.spark.read.format("binaryFile")
        .load(layer.path(dataset))
        .select(F.lit(dataset).alias("dataset"), "length")
        for dataset in _discover_datasets(layer)
    )
    return files_df.groupBy("dataset").agg(
        F.count("*").alias("n_files"), F.sum("length").alias("n_bytes")
    )


def log_layer(layer: Layer) -> None:
    """Log the file count and total size of each dataset in a layer."""
    for dataset, n_files, n_bytes in sorted(get_layer_file_stats(layer).collect()):
        log.info(
            "%s: %d files, %d bytes",
            storage.redact_path(layer.path(dataset)),
            n_files,
            n_bytes,
        )


def _describe_columns(dataset: str, df: DataFrame) -> DataFrame:
    n_rows = F.count("*")
    column_stats = (
        F.struct(
            F.lit(dataset).alias("dataset"),
            F.lit(field.name).alias("column_name"),
            F.lit(column_no).alias("column_no"),
            F.lit(field.dataType.simpleString()).alias("column_type"),
            n_rows.alias("n_rows"),
            (n_rows - F.count(column_named(field.name))).alias("n_nulls"),
        )
        for column_no, field in enumerate(df.schema, start=1)
    )
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def audit_layer(layer: Layer) -> DataFrame:
    """Return one row per dataset and column in a layer, with its type and row, null, file and byte counts."""
    stats_df = _union_by_name(
        _describe_columns(dataset, layer.read(dataset))
        for dataset in _discover_datasets(layer)
    )
    return stats_df.join(get_layer_file_stats(layer), "dataset")


def _value_counts(dataset: str, df: DataFrame, data_type: DataType) -> DataFrame:
    """Count occurrences of each value in every column of the given type.

    The columns are unpivoted so that one aggregation covers them all. A placeholder row with count 0 is added
    per column so that the columns of an empty dataset still appear in the result.
    """
    column_names = [field.name for field in df.schema if field.dataType == data_type]
    unpivoted_df = df.select(
        F.posexplode(F.array(*map(column_named, column_names))).alias(
            "position", "value"
        )
    )
    placeholders_df = df.sparkSession.range(
        len(column_names), numPartitions=1
    ).selectExpr("int(id)", "NULL", "0L")
    length = (
        F.zeroifnull(F.length("value"))
        if data_type == TEXT
        else F.lit(None).cast("int")
    )
    counts_df = unpivoted_df.groupBy("position", "value").count().union(placeholders_df)
    return counts_df.select(
        F.lit(dataset).alias("dataset"),
        F.get(F.lit(column_names), "position").alias("column_name"),
        F.isnull("value").alias("is_null"),
        length.alias("length"),
        "count",
    )


def profile_columns(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, null, exact distinct and character counts per column, to verify that a copy is lossless."""
    counts_df = _union_by_name(
        _value_counts(dataset, df, data_type)
        for dataset, df in datasets.items()
        for data_type in dict.fromkeys(field.dataType for field in df.schema)
    )
    return counts_df.groupBy("dataset", "column_name").agg(
        F.expr("sum(count) AS n_rows"),
        F.expr("sum(IF(is_null, count, 0)) AS n_nulls"),
        F.expr("count_if(NOT is_null) AS n_distinct"),
        F.expr("sum(length * count) AS n_chars"),
    )


def compute_transformed_totals(transformed: Mapping[str, DataFrame]) -> DataFrame:
    """Compute control totals per competition for the three transformed tables."""
    measures = {
        "main": ["1 AS n_editions", "champion_same_country AS n_host_titles"],
        "teams": ["1 AS n_team_rows", "team_goals"],
        "scorers": ["1 AS n_scorer_rows", "total_goals AS scorer_goals"],
    }
    df = _union_by_name(
        transformed[name].selectExpr("competition_id", *exprs)
        for name, exprs in measures.items()
    )
    return df.groupBy("competition_id").agg(
        *(_sum_or_zero(name).alias(name) for name in df.columns[1:])
    )


def compute_published_totals(published: Mapping[str, DataFrame]) -> DataFrame:
    """Compute control totals for each dashboard table: row, column, team and goal counts."""
    return _union_by_name(
        df.agg(
            F.lit(dataset).alias("dataset"),
            F.count("*").alias("n_rows"),
            F.lit(len(df.columns)).alias("n_columns"),
            F.count_distinct("winner" if dataset == "general" else "team_name").alias(
                "n_teams"
            ),
            _total_goals("outputs", dataset),
        )
        for dataset, df in published.items()
    )


def compute_lake_totals(lake: Lake) -> DataFrame:
    """Compute row counts and goal totals for every pipeline dataset, for reconciliation across layers."""
    layers = {"raw": lake.raw, "transformed": lake.transformed, "outputs": lake.outputs}
    return _union_by_name(
        layer.read(dataset).agg(
            F.lit(layer_name).alias("layer"),
            F.lit(dataset).alias("dataset"),
            F.count("*").alias("n_rows"),
            _total_goals(layer_name, dataset),
        )
        for layer_name, layer in layers.items()
        for dataset in GOAL_COLUMNS[layer_name]
    )


def compute_team_totals(outputs: Layer) -> DataFrame:
    """Aggregate the three dashboard tables by team name: titles, title defences, goals and best scorer rank."""
    combined_df = _union_by_name(
        [
            outputs.read("general").selectExpr(
                "winner AS team_name", "true AS is_title"
            ),
            outputs.read("champions").selectExpr(
                "team_name",
                f"final_stage_next_wc <=> '{CHAMPION}' AS is_defended",
                "team_goals",
            ),
            outputs.read("scorers").select("team_name", "total_goals", "ranking"),
        ]
    )
    return combined_df.groupBy("team_name").agg(
        F.count("is_title").alias("n_titles"),
        F.count("is_defended").alias("n_champion_rows"),
        F.count_if("is_defended").alias("n_defended"),
        _sum_or_zero("team_goals").alias("champion_goals"),
        F.count("total_goals").alias("n_scorers"),
        _sum_or_zero("total_goals").alias("scorer_goals"),
        F.min("ranking").alias("best_ranking"),
    )
