"""Bootstrap confidence intervals for win rates."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moonledger.gold.models import group_seats_by_model
from moonledger.operators.rows import aggregate
from moonledger.settings import MIN_GAMES


def win_rate_bootstrap(
    games: DataFrame, resamples: int = 4000, min_games: int = MIN_GAMES
) -> DataFrame:
    """Compute a 95% percentile interval for the per-game win rate by model and cohort (null below ``min_games``).

    The share of winning seats in a game has only a few distinct values. Resampling games with replacement is equivalent
    to drawing multinomial counts over the histogram of shares, so the cost does not grow with the number of games.
    """
    win_share_expr = "size(array_remove(held.is_winner, false)) / size(held) AS share"
    win_shares = group_seats_by_model(games).selectExpr(
        "cohort_id", "held[0].model_name AS model_name", win_share_expr
    )
    per_model = aggregate(
        aggregate(win_shares, win_shares.columns, games="count(*)"),
        ["cohort_id", "model_name"],
        games_played="sum(games)",
        episode_equal_win_rate="sum(share * games) / sum(games)",
        histogram=f"IF(sum(games) >= {min_games:d}, sort_array(collect_list(struct(share, games))), NULL)",
    )

    @F.arrow_udf("array<double>")
    def compute_intervals(histograms: pa.Array, seeds: pa.Array) -> pa.Array:
        rows = zip(histograms.to_pylist(), seeds.to_pylist())
        return pa.array(
            [
                bins and _bootstrap_interval(bins, seed, resamples)
                for bins, seed in rows
            ],
            pa.list_(pa.float64()),
        )

    with_bounds = per_model.withColumn(
        "bounds", compute_intervals("histogram", F.xxhash64("cohort_id", "model_name"))
    )
    return with_bounds.selectExpr(
        "* EXCEPT (histogram, bounds)",
        "bounds[0] AS lower_bound",
        "bounds[1] AS upper_bound",
    )


def _bootstrap_interval(
    histogram: list[dict], seed: int, resamples: int
) -> list[float]:
    win_shares = np.array([entry["share"] for entry in histogram])
    game_counts = np.array([entry["games"] for entry in histogram])
    draws = np.random.default_rng(abs(seed)).multinomial(
        game_counts.sum(), game_counts / game_counts.sum(), size=resamples
    )
    return np.quantile(draws @ win_shares / game_counts.sum(), [0.025, 0.975]).tolist()
