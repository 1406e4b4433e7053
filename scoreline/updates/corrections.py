"""Apply the change feed of match corrections to stored tables and build the history of corrected scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.operators.blocks import previous, run_number, with_window_columns
from scoreline.operators.joins import null_safe_join
from scoreline.operators.matches import (
    CHANGE_ORDER,
    TEAM_GOALS_COLUMNS,
    apply_match_changes,
    filter_not_null,
    filter_with_match_id,
    get_latest_corrections,
    get_latest_reports,
)
from scoreline.plans.standings import team_standings
from scoreline.sources import storage
from scoreline.sources.keyed_table import KeyedTable
from scoreline.sources.rulebook import Rulebook
from scoreline.sources.schemas import EDITION_KEY, MATCH_COLUMNS
from scoreline.sources.workspace import materialize


def _get_unapplied_changes(corrections: DataFrame, applied: DataFrame) -> DataFrame:
    """Return the latest change for each match, unless that change or a newer one has already been applied."""
    applied_versions = filter_not_null(applied, "change_id").select(
        "match_id", F.struct(CHANGE_ORDER).alias("done")
    )
    changes = get_latest_corrections(corrections).join(
        applied_versions, "match_id", "left"
    )
    return changes.filter(
        F.isnull("done") | (F.struct(CHANGE_ORDER) > F.col("done"))
    ).drop("done")


class StoredMatches:
    """A table with one row per match, updated from any number of correction batches arriving in any order.

    Deleted matches are kept as hidden tombstones so that an older upsert in a later batch cannot restore them.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.table = KeyedTable(spark, root, ["match_id"])

    def rebuild(self, matches: DataFrame) -> None:
        """Rebuild the table from the latest report of each match, preserving changes that were already applied."""
        change_defaults = [
            "NULL::timestamp_ntz AS changed_at",
            "NULL::bigint AS change_id",
            "false AS is_deleted",
        ]
        snapshot = get_latest_reports(matches).selectExpr(
            *MATCH_COLUMNS, *change_defaults
        )
        if self.table.exists:
            applied = filter_not_null(self.table.read(), "change_id")
            snapshot = snapshot.join(applied, "match_id", "left_anti").unionByName(
                applied
            )
        self.table.replace_all(snapshot)

    def correct(self, corrections: DataFrame) -> None:
        """Upsert or delete each corrected match according to its latest change. Only these matches are written."""
        existing = self.table.rows_for(corrections)
        self.table.merge(
            _get_unapplied_changes(corrections, existing).select(existing.columns)
        )

    def read(self) -> DataFrame:
        """Return the non-deleted matches, each with the ``change_id`` of its applied correction, if any."""
        return (
            self.table.read()
            .filter("NOT is_deleted")
            .select(*MATCH_COLUMNS, "change_id")
        )


class StoredStandings:
    """The team standings table, with a ``refreshed`` flag on editions that were recomputed after corrections.

    Applied changes are stored alongside it, so each refresh only needs the new corrections.
    """

    def __init__(
        self, root: str, matches: DataFrame, editions: DataFrame, rules: Rulebook
    ):
        spark = matches.sparkSession
        self.table = KeyedTable(
            spark, storage.child(root, "standings"), ["competition_id", "wc_year"]
        )
        self._applied = KeyedTable(spark, storage.child(root, "changes"), ["match_id"])
        self._matches = filter_with_match_id(matches)
        self._editions = editions
        self._rules = rules

    def _current_reports(self) -> DataFrame:
        return (
            apply_match_changes(self._matches, self._applied.read())
            if self._applied.exists
            else self._matches
        )

    def _standings(self, reports: DataFrame, refreshed: bool) -> DataFrame:
        return team_standings(reports, self._editions, self._rules).withColumn(
            "refreshed", F.lit(refreshed)
        )

    def rebuild(self) -> None:
        """Recompute all editions from the reports and the changes applied so far."""
        self.table.replace_all(
            self._standings(self._current_reports(), refreshed=False)
        )

    def refresh(self, corrections: DataFrame) -> None:
        """Recompute and replace only the editions in which the corrections add or remove a report.

        Teams and editions with no remaining matches are deleted. The applied changes are committed last, so an
        interrupted refresh is safe to retry.
        """
        applied = self._applied
        pending = (
            _get_unapplied_changes(corrections, applied.rows_for(corrections))
            if applied.exists
            else get_latest_corrections(corrections)
        )
        changes = materialize(pending, "changes")
        reports = self._current_reports()
        old_editions = reports.join(changes, "match_id", "left_semi").select(
            EDITION_KEY
        )
        new_editions = changes.filter("NOT is_deleted").select(EDITION_KEY)
        affected_editions = materialize(
            old_editions.union(new_editions).distinct(), "touched"
        )

        affected_reports = null_safe_join(
            reports, affected_editions, EDITION_KEY, "left_semi"
        )
        recomputed = self._standings(
            apply_match_changes(affected_reports, changes), refreshed=True
        )
        tombstones = affected_editions.toDF(*self.table.keys)
        self.table.merge(
            recomputed.unionByName(tombstones, allowMissingColumns=True),
            removes=F.isnull("refreshed"),
        )
        applied.merge(changes)

    def read(self) -> DataFrame:
        """Return the current team standings."""
        return self.table.read()


def score_history(corrections: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of match scores. Consecutive upserts with the same score form one version.

    A delete closes the current version without opening a new one. A faulty producer can send any number of
    changes for one match, so skewed matches are processed in blocks.
    """
    changes = corrections.selectExpr(
        "match_id",
        "changed_at",
        "change_id",
        "change_kind != 'delete' AS is_upsert",
        *TEAM_GOALS_COLUMNS,
    ).distinct()
    is_upsert = F.col("is_upsert")
    state = F.struct("is_upsert", *TEAM_GOALS_COLUMNS)
    prev_state = F.get("previous", 0)
    versioned = with_window_columns(
        changes,
        ["match_id"],
        CHANGE_ORDER,
        previous=previous(state, 1),
        versions=run_number(F.when(is_upsert, state)),
    )

    # A change can both belong to one version and close the previous one.
    current_version = F.expr("struct(versions AS version, true AS belongs)")
    closed_version = F.expr(
        "struct(versions - int(is_upsert) AS version, false AS belongs)"
    )
    version_refs = F.array(
        F.when(is_upsert, current_version),
        F.when(prev_state["is_upsert"] & (state != prev_state), closed_version),
    )
    return (
        versioned.select("*", F.inline(version_refs))
        .filter("version IS NOT NULL")
        .groupBy("match_id", F.col("version").cast("int").alias("version_no"))
        .agg(
            *(
                F.expr(f"max({column}) FILTER (WHERE belongs) AS {column}")
                for column in TEAM_GOALS_COLUMNS
            ),
            F.count_if("belongs").alias("n_changes"),
            F.min("changed_at").alias("valid_from"),
            F.expr("max(changed_at) FILTER (WHERE NOT belongs) AS valid_to"),
        )
    )
