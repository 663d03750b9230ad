"""Token usage, reported cost and failures. Reads only actions to avoid double-counting metrics repeated in the log."""

from __future__ import annotations

from pyspark.sql import DataFrame

from moonledger.functions.expressions import literal, record
from moonledger.game import HAS_ERROR
from moonledger.operators.rows import aggregate, select_deduplicated
from moonledger.schemas import ACTION_KEY
from moonledger.silver.roster import join_player_by_chunk, join_player

MEASURES = ("prompt_tokens", "completion_tokens", "reported_cost")

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def model_usage_cost(actions: DataFrame, players: DataFrame) -> DataFrame:
    """Aggregate token usage, reported cost and failures per model and action type across all games."""
    sum_exprs = {measure: f"sum({measure})" for measure in MEASURES}
    per_player = aggregate(
        select_deduplicated(
            actions,
            ACTION_KEY,
            "actor_id",
            "action_type",
            f"{HAS_ERROR} AS failed",
            *MEASURES,
        ),
        ["episode_id", "actor_id", "action_type"],
        actions="count(*)",
        failed="count_if(failed)",
        priced="count(reported_cost)",
        **sum_exprs,
    )
    per_model = aggregate(
        join_player(per_player, players, "actor_id", "model_name"),
        ["model_name", "action_type"],
        actions="sum(actions)",
        games="count(DISTINCT episode_id)",
        error_count="sum(failed)",
        priced_actions="sum(priced)",
        **sum_exprs,
    )
    return per_model.selectExpr(
        "*",
        "try_divide(reported_cost, priced_actions) AS cost_per_action",
        "error_count / actions AS error_rate",
    )


def token_usage_quantiles(
    actions: DataFrame, players: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate p50, p90 and p99 of each measure per model, using mergeable sketches with the given ``rank_error``."""
    action_usage = join_player_by_chunk(
        select_deduplicated(actions, ACTION_KEY, "actor_id", *MEASURES),
        players,
        "actor_id",
        "model_name",
    )
    probabilities = ", ".join(map(str, QUANTILES.values()))
    measure_exprs = [
        {
            "measure": literal(measure),
            "value_count": f"count({measure})",
            "points": f"percentile_approx(double({measure}), array({probabilities}), {round(1 / rank_error)})",
        }
        for measure in MEASURES
    ]
    per_model = aggregate(
        action_usage,
        ["model_name"],
        measures=f"array({', '.join(map(record, measure_exprs))})",
    )
    quantile_exprs = [
        f"points[{index}] AS {name}" for index, name in enumerate(QUANTILES)
    ]
    per_measure = per_model.selectExpr("model_name", "inline(measures)").filter(
        "value_count > 0"
    )
    return per_measure.selectExpr("* EXCEPT (points)", *quantile_exprs)
