"""Player survival curves and win probabilities by game state."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moonledger.gold.models import explode_player_appearances
from moonledger.operators.rows import aggregate, with_columns_no_pushdown

_STATE_SCHEMA = "struct<wolves_alive: bigint, villagers_alive: bigint>"


def role_survival_curves(games: DataFrame) -> DataFrame:
    """Compute Kaplan-Meier curves per cohort, model and role. Survivors are censored on the game's last day."""
    durations = explode_player_appearances(games).selectExpr(
        "*", "IF(is_alive_final, final_day, eliminated_during_day) AS day"
    )
    group_keys = ["cohort_id", "model_name", "role"]
    daily_counts = aggregate(
        durations.filter("day >= 0"),
        [*group_keys, "day"],
        eliminated="count_if(NOT is_alive_final)",
        censored="count_if(is_alive_final)",
    )
    window = Window.partitionBy(*group_keys)
    at_risk = daily_counts.withColumn(
        "at_risk",
        F.expr("sum(eliminated + censored)").over(window.orderBy(F.desc("day"))),
    )
    survival = F.product(F.expr("1 - eliminated / at_risk")).over(window.orderBy("day"))
    return at_risk.select(
        *group_keys,
        "day",
        "at_risk",
        "eliminated",
        "censored",
        survival.alias("survival"),
    )


def state_win_probability(games: DataFrame) -> DataFrame:
    """Estimate the village win probability per cohort and state (number of living wolves and villagers).

    Games are aggregated into state transition counts. A cohort has a fixed roster and therefore only a few dozen
    states. These are solved by backward induction, smallest first, each from its successor states.
    """
    transition_counts = aggregate(
        _get_state_transitions(games),
        ["cohort_id", "state", "next_state"],
        games="count(*)",
        village_wins="count_if(winner_team = 'Villagers')",
    )
    states = aggregate(
        transition_counts,
        ["cohort_id", "state"],
        games_reached="sum(games)",
        games_ended="sum(IF(next_state IS NULL, games, 0))",
        moves="sort_array(collect_list(struct(next_state, games, village_wins)))",
    )
    markov_chains = aggregate(
        states,
        ["cohort_id"],
        chain="sort_array(collect_list(struct(state, games_reached, games_ended, moves)))",
    )
    expected_wins = """aggregate(link.moves, 0D, (wins, move) ->
        wins + IF(move.next_state IS NULL, move.village_wins, move.games * valued[move.next_state]))"""
    win_probabilities = f"""aggregate(chain, CAST(map() AS map<{_STATE_SCHEMA}, double>), (valued, link) ->
        map_concat(valued, map(link.state, {expected_wins} / link.games_reached)))"""
    solved_states = with_columns_no_pushdown(
        markov_chains, {"chances": win_probabilities}
    ).selectExpr("cohort_id", "chances", "inline(chain)")
    return solved_states.selectExpr(
        "cohort_id",
        "state.*",
        "games_reached",
        "games_ended",
        "chances[state] AS village_win_probability",
    )


def _get_state_transitions(games: DataFrame) -> DataFrame:
    """Return one row per game and visited ``state``; ``next_state`` is null for the game's final state."""
    eliminations = """transform(
        filter(seats, seat -> NOT seat.is_alive_final AND seat.team IN ('Werewolves', 'Villagers')
            AND seat.eliminated_during_day >= 0 AND seat.eliminated_during_phase IN ('Day', 'Night')),
        seat -> struct(
            seat.team, 2 * seat.eliminated_during_day + int(seat.eliminated_during_phase = 'Night') AS moment)
    )"""

    def count_alive(team: str) -> str:
        eliminated = f"filter(departures, gone -> gone.team = '{team}' AND gone.moment <= moment)"
        return f"size(filter(seats, seat -> seat.team = '{team}')) - size({eliminated})"

    state = f"CAST(struct({count_alive('Werewolves')}, {count_alive('Villagers')}) AS {_STATE_SCHEMA})"
    time_steps = "sort_array(array_union(array(-1L), departures.moment))"
    game_eliminations = games.selectExpr(
        "cohort_id", "winner_team", "seats", f"{eliminations} AS departures"
    )
    state_paths = with_columns_no_pushdown(
        game_eliminations, {"path": f"transform({time_steps}, moment -> {state})"}
    )
    visited_states = state_paths.selectExpr("*", "posexplode(path) AS (place, state)")
    return visited_states.selectExpr(
        "cohort_id", "winner_team", "state", "get(path, place + 1) AS next_state"
    )
