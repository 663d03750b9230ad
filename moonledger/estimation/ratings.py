"""Model ratings adjusted for teammates, opponents and side advantage.

Each cohort is fitted with a team Bradley-Terry model and a standard normal prior: the village's log-odds of winning
are an intercept (the village advantage) plus its players' mean rating minus the wolves' mean rating.

Cohorts are split into shards of bounded size, and each shard is fitted independently. For a single-shard cohort that
fit is final. For larger cohorts, the mean of the shard fits initializes a distributed Newton's method, which sums the
per-shard gradients and Hessians and converges to the same optimum as an unsharded fit.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from moonledger.operators.rows import aggregate, join_salted, union_by_name
from moonledger.sources.storage import truncate_lineage

GAMES_PER_SHARD = 50_000

_SHARD_KEYS = ["cohort_id", "shard"]
_TOLERANCE = 1e-9
_MAX_STEPS = 200

# A cohort's parameter vector is the intercept followed by the model ratings, sorted by model name.
_FIT_SCHEMA = (
    "cohort_id string, shards bigint, parameters array<double>, converged boolean"
)
_DERIVATIVES_SCHEMA = "cohort_id string, parameters array<double>, gradient array<double>, curvature array<double>"


def model_strength_ratings(
    games: DataFrame, games_per_shard: int = GAMES_PER_SHARD
) -> DataFrame:
    """Estimate each model's ``strength`` and its cohort's ``village_advantage``, both as odds multipliers."""
    teams = {"village": "Villagers", "wolves": "Werewolves"}
    lineup_exprs = [
        f"filter(seats, seat -> seat.team = '{team}').model_name AS {side}"
        for side, team in teams.items()
    ]
    matchups = truncate_lineage(
        games.selectExpr(
            "cohort_id", "episode_id", "winner_team = 'Villagers' AS won", *lineup_exprs
        )
    )
    cohorts = truncate_lineage(_summarize_cohorts(matchups, games_per_shard))
    sharded_games = join_salted(
        matchups, cohorts, ["cohort_id"], "episode_id"
    ).selectExpr(
        "cohort_id",
        "shards",
        "pmod(xxhash64(episode_id), shards) AS shard",
        "size(models) + 1 AS width",
        "won",
        *[
            f"transform({side}, name -> array_position(models.model_name, name)) AS {side}"
            for side in teams
        ],
    )
    fits = sharded_games.groupBy(*_SHARD_KEYS).applyInArrow(_fit_shard, _FIT_SCHEMA)
    if not cohorts.filter("shards > 1").isEmpty():
        fits = _fit_until_converged(
            fits.groupBy("cohort_id").applyInArrow(_average_shard_fits, _FIT_SCHEMA),
            sharded_games.filter("shards > 1"),
        )

    model_fits = cohorts.join(fits.drop("shards"), "cohort_id").selectExpr(
        "*", "posexplode(models) AS (place, model)"
    )
    return model_fits.selectExpr(
        "cohort_id",
        "model.*",
        "exp(parameters[place + 1]) AS strength",
        "exp(parameters[0]) AS village_advantage",
    )


def _summarize_cohorts(matchups: DataFrame, games_per_shard: int) -> DataFrame:
    """Return each cohort's ``models`` (sorted by name, with game counts) and its number of ``shards``."""
    game_models = matchups.selectExpr(
        "cohort_id", "posexplode(array_union(village, wolves)) AS (place, model_name)"
    )
    model_counts = aggregate(
        game_models,
        ["cohort_id", "model_name"],
        games_played="count(*)",
        games="count_if(place = 0)",
    )
    return aggregate(
        model_counts,
        ["cohort_id"],
        models="sort_array(collect_list(struct(model_name, games_played)))",
        shards=f"ceil(sum(games) / {games_per_shard:d})",
    )


def _fit_until_converged(
    initial_fits: DataFrame, sharded_games: DataFrame
) -> DataFrame:
    """Run distributed Newton steps on all unconverged cohorts in parallel until every cohort converges."""
    sharded_games = truncate_lineage(sharded_games)
    fits = truncate_lineage(initial_fits)
    converged_fits = []
    for _ in range(_MAX_STEPS):
        converged_fits.append(fits.filter("converged"))
        unconverged_fits = fits.filter("NOT converged")
        if unconverged_fits.isEmpty():
            return union_by_name(converged_fits)
        shard_parameters = unconverged_fits.selectExpr(
            "cohort_id", "explode(sequence(0, shards - 1)) AS shard", "parameters"
        )
        cogrouped = (
            sharded_games.join(shard_parameters, _SHARD_KEYS, "left_semi")
            .groupBy(*_SHARD_KEYS)
            .cogroup(shard_parameters.groupBy(*_SHARD_KEYS))
        )
        derivatives = cogrouped.applyInArrow(
            _compute_shard_derivatives, _DERIVATIVES_SCHEMA
        )
        fits = truncate_lineage(
            derivatives.groupBy("cohort_id").applyInArrow(
                _apply_combined_newton_step, _FIT_SCHEMA
            )
        )
    raise RuntimeError(f"Ratings did not converge in {_MAX_STEPS} steps")


def _fit_shard(games: pa.Table) -> pa.Table:
    """Fit one shard, scaling its log-likelihood by the shard count to approximate the full cohort."""
    num_shards = games["shards"][0].as_py()
    num_parameters = games["width"][0].as_py()
    design = _build_design_matrix(games, num_parameters)
    labels = games["won"].to_numpy()
    parameters = np.zeros(num_parameters)
    for _ in range(_MAX_STEPS):
        gradient, neg_hessian = _compute_derivatives(design, labels, parameters)
        parameters, converged = _newton_step(
            parameters, num_shards * gradient, num_shards * neg_hessian
        )
        if converged:
            return _build_cohort_row(
                games,
                shards=num_shards,
                parameters=parameters,
                converged=num_shards == 1,
            )
    raise RuntimeError(f"Ratings did not converge in {_MAX_STEPS} steps")


def _average_shard_fits(fits: pa.Table) -> pa.Table:
    num_shards = fits["shards"][0].as_py()
    return _build_cohort_row(
        fits,
        shards=num_shards,
        parameters=_to_matrix(fits["parameters"]).mean(axis=0),
        converged=num_shards == 1,
    )


def _compute_shard_derivatives(games: pa.Table, current: pa.Table) -> pa.Table:
    parameters = _to_matrix(current["parameters"])[0]
    gradient, neg_hessian = _compute_derivatives(
        _build_design_matrix(games, len(parameters)),
        games["won"].to_numpy(),
        parameters,
    )
    return _build_cohort_row(
        current, parameters=parameters, gradient=gradient, curvature=neg_hessian.ravel()
    )


def _apply_combined_newton_step(shards: pa.Table) -> pa.Table:
    parameters = _to_matrix(shards["parameters"])[0]
    gradient = _to_matrix(shards["gradient"]).sum(axis=0)
    neg_hessian = (
        _to_matrix(shards["curvature"]).sum(axis=0).reshape(len(parameters), -1)
    )
    parameters, converged = _newton_step(parameters, gradient, neg_hessian)
    return _build_cohort_row(
        shards, shards=shards.num_rows, parameters=parameters, converged=converged
    )


def _build_design_matrix(games: pa.Table, num_parameters: int) -> np.ndarray:
    """Build one row per game: 1 for the intercept, then each model's village seat share minus its wolf seat share."""
    design = np.zeros((games.num_rows, num_parameters))
    design[:, 0] = 1
    for side, sign in (("village", 1), ("wolves", -1)):
        team_sizes = pc.list_value_length(games[side]).to_numpy()
        row_indices = np.repeat(np.arange(games.num_rows), team_sizes)
        np.add.at(
            design,
            (row_indices, pc.list_flatten(games[side]).to_numpy()),
            sign / team_sizes[row_indices],
        )
    return design


def _compute_derivatives(
    design: np.ndarray, labels: np.ndarray, parameters: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradient and the negative Hessian of the log-likelihood."""
    win_prob = 1 / (1 + np.exp(-design @ parameters))
    return (
        design.T @ (labels - win_prob),
        (design.T * (win_prob * (1 - win_prob))) @ design,
    )


def _newton_step(
    parameters: np.ndarray, gradient: np.ndarray, neg_hessian: np.ndarray
) -> tuple[np.ndarray, bool]:
    """Take a damped Newton step on the penalised log-likelihood and return ``(parameters, converged)``.

    The damping follows Sun and Tran-Dinh (2019) for the logistic loss, and improves the objective from any starting
    point without a line search. ``max_logit_change`` is an upper bound on the change in any log-odds.
    """
    step = np.linalg.solve(neg_hessian + np.eye(len(parameters)), gradient - parameters)
    max_logit_change = 3 * np.abs(step).max()
    if max_logit_change < _TOLERANCE:
        return parameters + step, True
    return parameters + step * np.log1p(max_logit_change) / max_logit_change, False


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def _build_cohort_row(group: pa.Table, **values: object) -> pa.Table:
    return pa.Table.from_pylist(
        [{"cohort_id": group["cohort_id"][0].as_py(), **values}]
    )
