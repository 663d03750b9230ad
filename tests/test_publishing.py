"""Tests for the silver and gold jobs: quality gates, table tags, table replacement and parameters."""

import threading

import pytest
from pyspark.errors import AnalysisException, PySparkException

from moonledger.audits.tables import expectation_report
from moonledger.gold.cohorts import cohort_games
from moonledger.gold.validation import validated_players
from moonledger.operators.expectations import ExpectationError
from moonledger.plans.gold_refresh import GOLD_TABLES, refresh_gold
from moonledger.plans.results import PublishResult, publish_gated
from moonledger.plans.silver_refresh import SILVER_TABLES, refresh_silver
from moonledger.session import overridden_conf
from moonledger.settings import Settings
from moonledger.silver.selection import classify_bundles
from moonledger.sources.lakehouse import Lakehouse
from moonledger.sources.tables import read_silver
from tests.support.tables import make_bundle, episode, event, make_df, player

STRICT_SETTINGS = Settings(strict=True)
INVALID_TIMESTAMP_EVENT = event(2, 0, 0, "day_start", created_at_raw="soon")


def game(episode_id, villager_models, werewolf_models, village_won=True):
    seats = [(model, "Villagers", village_won) for model in villager_models]
    seats += [(model, "Werewolves", not village_won) for model in werewolf_models]
    return make_bundle(
        f"{episode_id}.json",
        episode_id,
        episodes=[episode(episode_id, "Villagers" if village_won else "Werewolves")],
        players=[
            player(episode_id, f"p{seat}", seat, *attrs)
            for seat, attrs in enumerate(seats)
        ],
    )


def publish(spark, lakehouse, bundles, settings=Settings()):
    refresh_silver(make_df(spark, "episode_bundles", bundles), lakehouse, settings)
    return refresh_gold(lakehouse.schema("silver"), lakehouse, settings)


def test_gold_metrics_match_hand_calculated_values(spark, lakehouse):
    games = [game(1, "aab", "a"), game(2, "abc", "c", village_won=False)]
    gold = publish(spark, lakehouse, games, Settings(min_games=2, strict=True)).tables

    model_a = gold["model_overall_performance"].filter("model_name = 'a'").first()
    assert (
        model_a.player_appearances,
        model_a.games_played,
        model_a.wins,
        model_a.eligible_for_ranking,
    ) == (4, 2, 2, True)
    assert (
        model_a.win_rate,
        model_a.episode_equal_win_rate,
        model_a.role_balanced_win_rate,
    ) == pytest.approx((1 / 2, 1 / 3, 1 / 3))
    pair_rows = gold["model_pair_performance"].collect()
    pairs = {
        row.model_a + row.model_b: (row.games_played, row.wins) for row in pair_rows
    }
    assert pairs == {"aa": (1, 1), "ab": (2, 1), "ac": (1, 0), "bc": (1, 0)}

    assert list(gold) == list(GOLD_TABLES)
    for layer, tables in (("silver", SILVER_TABLES), ("gold", GOLD_TABLES)):
        for name, comment in tables.items():
            assert lakehouse.quality(layer, name) == layer
            assert (
                spark.catalog.getTable(lakehouse.table_name(layer, name)).description
                == comment
            )


def test_cohort_depends_only_on_rules_and_roles(spark):
    configurations = {
        1: '{"actTimeout":30}',
        2: '{"actTimeout":30,"seed":4,"runTimeout":null}',
        3: '{"actTimeout":31}',
    }
    episodes = [
        episode(4),
        *(
            episode(episode_id, configuration_json=text)
            for episode_id, text in configurations.items()
        ),
    ]
    players = [
        player(episode_id, f"p{episode_id}", episode_id, f"model {episode_id}")
        for episode_id in configurations
    ]
    players.append(player(4, "p", 0, role="Seer"))
    tables = make_df(spark, "game_episodes", episodes), make_df(
        spark, "game_players", players
    )

    def get_cohorts(**options):
        grouped_df = (
            cohort_games(*tables, **options)
            .groupBy("cohort_id")
            .agg({"episode_id": "collect_list"})
        )
        return sorted(sorted(ids) for _, ids in grouped_df.collect())

    assert get_cohorts() == [[1, 2], [3], [4]]
    assert get_cohorts(rule_keys=["seed"]) == [[1, 3], [2], [4]]


@pytest.mark.parametrize(
    ("extra", "rule", "quarantine"),
    [
        (make_bundle("other.json", 1, "edited"), "one_source_per_episode", "bundles"),
        (
            make_bundle("2.json", 2, events=[INVALID_TIMESTAMP_EVENT]),
            "valid_event_timestamp",
            "event_times",
        ),
    ],
)
def test_strict_silver_fails_before_any_table_is_written(
    spark, lakehouse, extra, rule, quarantine
):
    bundles_df = make_df(spark, "episode_bundles", [game(1, "a", "b"), extra])
    with pytest.raises(ExpectationError, match=rule):
        refresh_silver(bundles_df, lakehouse, STRICT_SETTINGS)
    assert not any(lakehouse.has("silver", name) for name in SILVER_TABLES)
    assert {
        row.episode_id for row in lakehouse.read("quarantine", quarantine).collect()
    } == {extra["episode_id"]}
    assert list(refresh_silver(bundles_df, lakehouse).failures) == [rule]


def test_strict_gold_fails_before_any_table_is_written(spark, lakehouse):
    inconsistent_game = game(2, "ab", "c")
    inconsistent_game["players"][0]["is_winner"] = False
    unfinished_game = {
        **game(3, "a", "b"),
        "episodes": [episode(3, None, final_phase="Day")],
    }
    with pytest.raises(ExpectationError) as exc_info:
        publish(
            spark,
            lakehouse,
            [game(1, "ab", "c"), inconsistent_game, unfinished_game],
            STRICT_SETTINGS,
        )
    assert exc_info.value.failures == {
        "winner_matches_faction": 1,
        "consistent_team_outcomes": 1,
    }
    assert not any(lakehouse.has("gold", name) for name in GOLD_TABLES)

    non_strict_result = refresh_gold(lakehouse.schema("silver"), lakehouse)
    assert {
        row.episode_id
        for row in non_strict_result.tables["team_episode_results"].collect()
    } == {1}
    assert [
        row.episode_id for row in lakehouse.read("quarantine", "games").collect()
    ] == [2]


def test_non_strict_quality_gate_does_not_block_writes(spark):
    write_done, df = threading.Event(), spark.range(1)

    def validate():
        assert write_done.wait(30)
        return {"some_rule": 2}

    def write():
        write_done.set()
        return {"numbers": df}

    assert publish_gated(spark, [validate], [write], strict=False) == PublishResult(
        {"numbers": df}, {"some_rule": 2}
    )


def test_strict_reports_raise_with_failed_rule_names(spark):
    bundles_df = make_df(
        spark,
        "episode_bundles",
        [make_bundle("a.json", 1), make_bundle("b.json", 1, "edited")],
    )
    episodes_df = make_df(spark, "game_episodes", [episode(1)])
    players_df = make_df(spark, "game_players", [player(1, "Ada", 0)] * 2)
    with pytest.raises(ExpectationError, match="one_source_per_episode"):
        classify_bundles(bundles_df, strict=True)
    with pytest.raises(ExpectationError, match="unique_player"):
        validated_players(episodes_df, players_df, strict=True)
    with pytest.raises(ExpectationError, match="one_source_per_episode.*unique_player"):
        expectation_report(bundles_df, episodes_df, players_df, strict=True)


@pytest.mark.parametrize(
    "location", ["silver", "a.b.c", ".silver", "spark_catalog.", ""]
)
def test_silver_location_requires_catalog_and_schema(lakehouse, location):
    with pytest.raises(ValueError, match="catalog.schema"):
        refresh_gold(location, lakehouse)


def test_silver_location_is_safe_from_sql_injection(spark):
    with pytest.raises(AnalysisException, match="NOT_FOUND"):
        read_silver(spark, "spark_catalog.x`; DROP SCHEMA default; --")
    with pytest.raises(ValueError, match="variable"):
        read_silver(spark, "spark_catalog.${env:HOME}")


def test_settings(spark):
    with pytest.raises(ValueError, match="at least 1"):
        Settings(min_games=0)
    conf = {
        "spark.moonledger.min_games": 3,
        "spark.moonledger.strict": "true",
        "spark.moonledger.rule_keys": "a, b",
    }
    with overridden_conf(spark, conf):
        assert Settings.from_session(spark) == Settings(3, True, ("a", "b"))
    assert Settings.from_session(spark) == Settings()


def test_failed_replace_preserves_previous_version(spark, lakehouse):
    def get_row_counts():
        catalog_df = spark.table(lakehouse.table_name("gold", "numbers"))
        return (
            catalog_df.count(),
            Lakehouse(spark, lakehouse.root, "elsewhere_")
            .read("gold", "numbers")
            .count(),
        )

    lakehouse.replace("gold", "numbers", spark.range(3), "Numbers.")
    with pytest.raises(PySparkException):
        lakehouse.replace(
            "gold",
            "numbers",
            spark.range(9).filter("assert_true(id < 8) IS NULL"),
            "Numbers.",
        )
    assert get_row_counts() == (3, 3)
    lakehouse.replace("gold", "numbers", spark.range(2), "Numbers.")
    assert get_row_counts() == (2, 2)
    active_versions = {
        path.split("/")[-2] for path in lakehouse.read("gold", "numbers").inputFiles()
    }
    superseded_versions = {path.split("/")[-1] for path in lakehouse.superseded()}
    assert len(superseded_versions) == 2 and not superseded_versions & active_versions


def test_replace_allows_schema_change(spark, lakehouse):
    lakehouse.replace("gold", "numbers", spark.range(3), "Numbers.")
    replaced_df = lakehouse.replace(
        "gold",
        "numbers",
        spark.range(1).selectExpr("id", "'one' AS name"),
        "Named numbers.",
    )
    assert replaced_df.first().asDict() == {"id": 0, "name": "one"}
