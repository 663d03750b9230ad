"""Table-level checks: row counts, logical keys and expectations."""

from __future__ import annotations

from pyspark.sql import DataFrame

from moonledger.gold.validation import (
    PLAYER_RULES,
    TEAM_RULE,
    join_players_to_episodes,
    aggregate_team_outcomes,
)
from moonledger.operators.expectations import ExpectationError, summarise
from moonledger.operators.rows import aggregate, union_by_name
from moonledger.schemas import SILVER_KEYS
from moonledger.silver.selection import (
    ONE_SOURCE,
    select_source_bundles,
    classify_bundles,
)
from moonledger.silver.tables import VALID_TIMESTAMP, event_times
from moonledger.sources.storage import truncate_lineage
from moonledger.sources.tables import Silver


def episode_row_counts(silver: Silver) -> DataFrame:
    """Count rows per game in each of the four silver tables, reporting 0 where a game is missing from a table."""
    table_counts = union_by_name(
        aggregate(table, ["episode_id"], **{name: "count(*)"})
        for name, table in silver._asdict().items()
    )
    per_game = aggregate(
        table_counts,
        ["episode_id"],
        **{name: f"coalesce(sum({name}), 0)" for name in Silver._fields},
    )
    return per_game.unpivot("episode_id", list(Silver._fields), "dataset", "row_count")


def duplicate_logical_keys(silver: Silver) -> DataFrame:
    """Return logical keys that occur in more than one row. ``local_key`` is the key without ``episode_id``."""

    def find_duplicates(name: str, table: DataFrame) -> DataFrame:
        key_columns = SILVER_KEYS[name]
        local_key = " || ':' || ".join(key_columns[1:]) or "''"
        counts = aggregate(table, key_columns, duplicate_count="count(*)").filter(
            "duplicate_count > 1"
        )
        return counts.selectExpr(
            f"'{name}' AS dataset",
            "episode_id",
            f"{local_key} AS local_key",
            "duplicate_count",
        )

    return union_by_name(
        find_duplicates(name, table) for name, table in silver._asdict().items()
    )


def expectation_report(
    bundles: DataFrame, episodes: DataFrame, players: DataFrame, strict: bool = False
) -> DataFrame:
    """Return one row per silver and gold layer expectation. In strict mode, raise an error listing any failed rules."""
    classified_bundles = truncate_lineage(classify_bundles(bundles))
    episode_players = truncate_lineage(join_players_to_episodes(episodes, players))
    checks = [
        ("silver", classified_bundles, [ONE_SOURCE]),
        (
            "silver",
            event_times(
                select_source_bundles(
                    bundles, classified_bundles.filter("status <> 'kept'")
                )
            ),
            [VALID_TIMESTAMP],
        ),
        ("gold", episode_players, PLAYER_RULES),
        ("gold", aggregate_team_outcomes(episode_players), [TEAM_RULE]),
    ]
    report = union_by_name(
        summarise(df, rules, "episode_id").selectExpr(
            "rule",
            f"'{layer}' AS layer",
            "checked",
            "failed",
            "failed_groups AS failed_episodes",
            "failed = 0 AS passed",
        )
        for layer, df, rules in checks
    )
    if strict and (
        failures := {
            row.rule: row.failed for row in report.filter("NOT passed").collect()
        }
    ):
        raise ExpectationError(failures)
    return report
