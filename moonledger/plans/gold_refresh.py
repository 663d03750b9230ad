"""Rebuild the gold tables from silver."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from moonledger.audits.keys import rule_coverage
from moonledger.gold import models, teams
from moonledger.gold.cohorts import (
    GAME_RULES,
    get_invalid_games,
    validate_games,
    get_rankable_games,
)
from moonledger.operators.expectations import expectations_from_failed_rules
from moonledger.plans.results import QualityGate, PublishResult, publish_gated
from moonledger.session import run_concurrently
from moonledger.settings import DEFAULTS, Settings
from moonledger.sources.lakehouse import Lakehouse
from moonledger.sources.storage import truncate_lineage
from moonledger.sources.tables import read_silver
from moonledger.timeline.assembly import cluster_by_game, game_timeline

PERFORMANCE_TABLES = {
    "model_role_performance": "Wins and survival of each model in each role, per cohort of equal rules.",
    "model_overall_performance": "Each model's figures per cohort, with win rates by seat, by game and by role.",
    "team_episode_results": "One result per team and game, with its lineup.",
    "model_team_performance": "How often a team wins with a given model on it.",
    "model_pair_performance": "How often a team wins with two given models on it.",
    "team_lineup_performance": "How often each exact lineup of models and roles wins.",
}
GOLD_TABLES = {
    **PERFORMANCE_TABLES,
    "game_timeline": "Every game's actions and outcomes in order of play, with a roster anchor per player and phase.",
}


def refresh_gold(
    silver_location: str, lakehouse: Lakehouse, settings: Settings = DEFAULTS
) -> PublishResult:
    """Check the silver tables in ``catalog.schema``, then replace all seven gold tables.

    A rule key that no game has is logged as a warning, since games that differ in that rule would share a cohort.

    Raises:
        ValueError: If the location has another form.
        ExpectationError: In strict mode, if a game breaks an expectation. No gold table is replaced then.
    """
    silver = read_silver(lakehouse.spark, silver_location)
    performance_job = partial(
        refresh_performance, silver.episodes, silver.players, lakehouse, settings
    )
    other_jobs = [
        partial(
            publish_timeline, silver.actions, silver.events, silver.players, lakehouse
        ),
        partial(rule_coverage, silver.episodes, settings.rule_keys),
    ]
    # The timeline is the slowest job and includes every game, so it waits for the quality gate only in strict mode.
    if settings.strict:
        result, (timeline, _) = performance_job(), run_concurrently(
            lakehouse.spark, other_jobs
        )
    else:
        result, timeline, _ = run_concurrently(
            lakehouse.spark, [performance_job, *other_jobs]
        )
    return PublishResult({**result.tables, "game_timeline": timeline}, result.failures)


def refresh_performance(
    episodes: DataFrame,
    players: DataFrame,
    lakehouse: Lakehouse,
    settings: Settings = DEFAULTS,
    tables: Sequence[str] = tuple(PERFORMANCE_TABLES),
) -> PublishResult:
    """Validate every game as in :func:`admit_games`, then rebuild the performance tables from the rankable games."""
    games, quality_gate = _prepare_games_and_gate(
        episodes, players, lakehouse, settings
    )
    write_tables = partial(_publish_performance, games, lakehouse, settings, tables)
    return publish_gated(
        lakehouse.spark, [quality_gate], [write_tables], settings.strict
    )


def admit_games(
    episodes: DataFrame,
    players: DataFrame,
    lakehouse: Lakehouse,
    settings: Settings = DEFAULTS,
) -> tuple[DataFrame, dict[str, int]]:
    """Run the gold quality gate and return the rankable games and the number of failing games per failed rule.

    Failing games are written to ``quarantine.games``. Games that are merely incomplete are dropped silently.
    """
    games, quality_gate = _prepare_games_and_gate(
        episodes, players, lakehouse, settings
    )
    return games, quality_gate()


def publish_timeline(
    actions: DataFrame, events: DataFrame, players: DataFrame, lakehouse: Lakehouse
) -> DataFrame:
    """Overwrite ``gold.game_timeline``, clustered by game so that reading one game skips the text of the others."""
    timeline = game_timeline(actions, events, players)
    return lakehouse.replace(
        "gold", "game_timeline", cluster_by_game(timeline), GOLD_TABLES["game_timeline"]
    )


def _prepare_games_and_gate(
    episodes: DataFrame, players: DataFrame, lakehouse: Lakehouse, settings: Settings
) -> tuple[DataFrame, QualityGate]:
    validated = truncate_lineage(validate_games(episodes, players, settings.rule_keys))
    rules = expectations_from_failed_rules("failed_rules", GAME_RULES)
    quality_gate = partial(
        lakehouse.quarantine,
        "games",
        get_invalid_games(validated),
        rules,
        settings.strict,
    )
    return get_rankable_games(validated), quality_gate


def _publish_performance(
    games: DataFrame, lakehouse: Lakehouse, settings: Settings, tables: Sequence[str]
) -> dict[str, DataFrame]:
    """Overwrite performance tables in two stages: those derived from games, then those derived from team results."""
    published: dict[str, DataFrame] = {}

    def get_team_results() -> DataFrame:
        stored_results = published.get("team_episode_results")
        return (
            teams.team_episode_results(games)
            if stored_results is None
            else stored_results
        )

    def publish(name: str, build: Callable[[], DataFrame]) -> None:
        published[name] = lakehouse.replace("gold", name, build(), GOLD_TABLES[name])

    game_builders = {
        "model_role_performance": lambda: models.model_role_performance(
            games, settings.min_games
        ),
        "model_overall_performance": lambda: models.model_overall_performance(
            games, settings.min_games
        ),
        "model_pair_performance": lambda: teams.model_pair_performance(
            games, settings.min_games
        ),
        "team_episode_results": get_team_results,
    }
    team_builders = {
        "model_team_performance": lambda: teams.model_team_performance(
            get_team_results(), settings.min_games
        ),
        "team_lineup_performance": lambda: teams.team_lineup_performance(
            get_team_results(), settings.min_games
        ),
    }
    for stage in (game_builders, team_builders):
        run_concurrently(
            lakehouse.spark,
            [partial(publish, name, stage[name]) for name in tables if name in stage],
        )
    return {name: published[name] for name in tables}
