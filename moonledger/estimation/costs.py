"""Estimate token prices from reported action costs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from moonledger.operators.rows import aggregate, select_deduplicated
from moonledger.schemas import ACTION_KEY
from moonledger.silver.roster import join_player

# Sufficient statistics for least squares, where p is prompt tokens, c is completion tokens and y is cost.
_PRICED = "FILTER (WHERE y > 0)"
_UNPRICED = "FILTER (WHERE y IS NULL)"
_REGRESSION_AGGREGATES = {
    "training_actions": f"count(*) {_PRICED}",
    "unpriced_actions": f"count(*) {_UNPRICED}",
    **{a + b: f"sum({a} * {b}) {_PRICED}" for a, b in ("pp", "pc", "cc", "py", "cy")},
    **{
        f"unpriced_{token_column}": f"sum({token_column}) {_UNPRICED}"
        for token_column in "pc"
    },
}

# The solution is unique unless all actions have the same prompt-to-completion ratio. Comparing ratios detects this
# collinearity exactly, unlike a determinant computed from rounded sums.
_TOKEN_RATIO_EXPR = "CASE WHEN c <> 0 THEN p / c WHEN p <> 0 THEN double('inf') END"


def action_cost_model(
    actions: DataFrame, players: DataFrame, min_actions: int = 20
) -> DataFrame:
    """Fit each model's prompt and completion token prices by least squares, and estimate its unreported costs.

    Zero costs are excluded from training and are not treated as missing. The estimates are null if there are fewer than
    ``min_actions`` priced actions or the solution is not unique.
    """
    token_usage = select_deduplicated(
        actions.filter("prompt_tokens IS NOT NULL AND completion_tokens IS NOT NULL"),
        ACTION_KEY,
        "actor_id",
        "double(prompt_tokens) AS p",
        "double(completion_tokens) AS c",
        "reported_cost AS y",
    )
    per_player = aggregate(
        token_usage,
        ["episode_id", "actor_id"],
        **_REGRESSION_AGGREGATES,
        lowest_mix=f"min({_TOKEN_RATIO_EXPR}) {_PRICED}",
        highest_mix=f"max({_TOKEN_RATIO_EXPR}) {_PRICED}",
    )
    per_model = aggregate(
        join_player(
            per_player,
            players.filter("model_name IS NOT NULL"),
            "actor_id",
            "model_name",
            how="inner",
        ),
        ["model_name"],
        **{name: f"coalesce(sum({name}), 0)" for name in _REGRESSION_AGGREGATES},
        solvable=f"sum(training_actions) >= {min_actions:d} AND min(lowest_mix) < max(highest_mix)",
    )
    determinant = "IF(solvable, pp * cc - pc * pc, NULL)"
    with_prices = per_model.selectExpr(
        "*",
        f"try_divide(py * cc - cy * pc, {determinant}) AS prompt_price",
        f"try_divide(cy * pp - py * pc, {determinant}) AS completion_price",
    )
    return with_prices.selectExpr(
        "model_name",
        "training_actions",
        "unpriced_actions",
        "prompt_price",
        "completion_price",
        "prompt_price * unpriced_p + completion_price * unpriced_c AS estimated_missing_cost",
    )
