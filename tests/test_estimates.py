"""Validate approximate aggregations and fitted models against exact results and held-out games."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from moonledger.behaviour import queries as behaviour
from moonledger.catalog import build_sql
from moonledger.estimation import classifiers, queries, ratings, styles
from moonledger.gold.cohorts import cohort_games
from moonledger.sources.tables import DataFolder
from tests.support.compare import assert_same_rows, collect_rows, run_sql
from tests.support.tables import action, episode, export, generate_messy_tables, player


@pytest.fixture(scope="module")
def messy_dir(spark, tmp_path_factory):
    return export(tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=4))


@pytest.fixture(scope="module")
def sample_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(params=["messy_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def get_exact_result(query_name, data_dir):
    return run_sql(build_sql(query_name), data_dir).to_pandas()


def area_under_curve(labels, scores):
    positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )


def test_approximate_quantiles_are_within_rank_tolerance(spark, data_dir):
    actions = get_exact_result("actions_with_model", data_dir).fillna(
        {"model_name": "none"}
    )
    melted = actions.melt(
        "model_name", ["prompt_tokens", "completion_tokens", "reported_cost"]
    ).dropna()
    groups = {
        key: np.sort(group.value.to_numpy(float))
        for key, group in melted.groupby(["model_name", "variable"])
    }
    estimates = behaviour.token_usage_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        values = groups[row.model_name or "none", row.measure]
        assert row.value_count == len(values) and row.p50 <= row.p90 <= row.p99
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = np.flatnonzero(values == estimate) + 1
            assert (
                np.abs(ranks - quantile * len(values)).min() <= 0.005 * len(values) + 1
            )


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    actions = get_exact_result("actions_with_model", data_dir)
    chat_actions = actions.query("action_type == 'ChatAction'").dropna(
        subset=["message", "model_name"]
    )
    groups = {None: chat_actions, **dict(list(chat_actions.groupby("model_name")))}
    estimates = behaviour.distinct_message_estimates(spark, data_dir).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        messages = groups[row.model_name]
        assert row.messages == len(messages)
        assert row.distinct_messages == pytest.approx(
            messages.message.nunique(), rel=0.05, abs=2
        )
        assert row.distinct_games == pytest.approx(
            messages.episode_id.nunique(), rel=0.05, abs=2
        )


def test_penalised_likelihood_gradient_is_zero_at_fitted_ratings(spark, data_dir):
    model_ratings = queries.model_strength_ratings(spark, data_dir).toPandas()
    players = get_exact_result("cohort_players", data_dir).query(
        "team in ('Villagers', 'Werewolves')"
    )
    players = players.merge(
        model_ratings,
        on=["cohort_id", "model_name"],
        how="outer",
        validate="many_to_one",
    )
    team_sizes = players.groupby(["episode_id", "team"]).player_id.transform("size")
    players["weight"] = np.where(players.team == "Villagers", 1, -1) / team_sizes
    log_strength_diff = (
        (players.weight * np.log(players.strength))
        .groupby(players.episode_id)
        .transform("sum")
    )
    log_odds = np.log(players.village_advantage) + log_strength_diff
    players["surprise"] = (players.winner_team == "Villagers") - 1 / (
        1 + np.exp(-log_odds)
    )
    for _, model in players.groupby(["cohort_id", "model_name"]):
        assert (model.weight * model.surprise).sum() == pytest.approx(
            np.log(model.strength.iloc[0]), abs=1e-8
        )
        assert model.episode_id.nunique() == model.games_played.iloc[0]
    for _, cohort in players.drop_duplicates("episode_id").groupby("cohort_id"):
        assert cohort.surprise.sum() == pytest.approx(
            np.log(cohort.village_advantage.iloc[0]), abs=1e-8
        )


def test_ratings_are_independent_of_shard_size(spark, messy_dir):
    data = DataFolder(spark, messy_dir)
    games_df = cohort_games(data.episodes, data.players)
    sharded_df = ratings.model_strength_ratings(games_df, games_per_shard=3)
    assert_same_rows(
        collect_rows(sharded_df), collect_rows(ratings.model_strength_ratings(games_df))
    )


def test_bootstrap_intervals_match_normal_approximation_and_are_deterministic(
    spark, data_dir
):
    win_rates = (
        get_exact_result("cohort_players", data_dir)
        .groupby(["cohort_id", "model_name", "episode_id"])
        .is_winner.mean()
    )
    intervals = queries.win_rate_bootstrap(spark, data_dir).collect()
    assert len(intervals) == win_rates.groupby(level=[0, 1]).ngroups
    assert any(row.games_played >= 20 for row in intervals)
    for row in intervals:
        game_rates = win_rates[row.cohort_id, row.model_name].to_numpy()
        assert (row.games_played, row.episode_equal_win_rate) == (
            len(game_rates),
            pytest.approx(game_rates.mean()),
        )
        std_error = game_rates.std() / np.sqrt(len(game_rates))
        bounds = (
            game_rates.mean() - 1.96 * std_error,
            game_rates.mean() + 1.96 * std_error,
        )
        normal_interval = pytest.approx(bounds, abs=std_error / 2 + 1 / len(game_rates))
        assert (row.lower_bound, row.upper_bound) == (
            normal_interval if len(game_rates) >= 20 else (None, None)
        )
    assert sorted(queries.win_rate_bootstrap(spark, data_dir).collect()) == sorted(
        intervals
    )


def test_cost_model_recovers_prices_given_enough_non_collinear_samples(spark, tmp_path):
    def make_priced_actions(seat, token_counts):
        return [
            action(
                1,
                step,
                seat,
                f"p{seat}",
                "ChatAction",
                prompt_tokens=p,
                completion_tokens=c,
                reported_cost=cost,
            )
            for step, (p, c) in enumerate(token_counts)
            for cost in [None if step == 0 else 2e-6 * p + 5e-6 * c]
        ]

    varied = [(100 + step, step * step) for step in range(21)]
    collinear = [(3_000_003 * step, 7_000_001 * step) for step in range(40)]
    actions = (
        make_priced_actions(0, varied)
        + make_priced_actions(1, varied[:20])
        + make_priced_actions(2, collinear)
    )
    players = [
        player(1, f"p{seat}", seat, name)
        for seat, name in enumerate(["varied", "few", "proportional"])
    ]
    fitted = queries.action_cost_model(
        spark, export(tmp_path, game_actions=actions, game_players=players)
    ).collect()
    assert {row.model_name: row[3:] for row in fitted} == {
        "varied": pytest.approx((2e-6, 5e-6, 2e-4)),
        "few": (None, None, None),
        "proportional": (None, None, None),
    }


def test_wolf_model_predicts_held_out_games_using_only_public_features(
    spark, sample_dir
):
    data = DataFolder(spark, sample_dir)
    key_columns = ["episode_id", "player_id"]
    scored = (
        queries.wolf_detection_model(spark, sample_dir)
        .toPandas()
        .set_index(key_columns)
        .sort_index()
    )
    held_out = scored[scored.held_out]
    assert (
        len(held_out) >= 1000
        and area_under_curve(held_out.is_wolf, held_out.wolf_probability) >= 0.68
    )

    public_actions_df = data.actions.where(
        "action_type = 'ChatAction' OR (action_type = 'VoteAction' AND phase = 'Day')"
    )
    masked_team = F.expr(
        "IF(episode_id % 5 = 0 AND team = 'Werewolves', 'Villagers', team)"
    )
    masked_players_df = data.players.withColumn("team", masked_team)
    rescored_df = classifiers.wolf_detection_model(
        public_actions_df.drop("reasoning", "perceived_threat_level"),
        masked_players_df.drop("role"),
    )
    rescored = rescored_df.toPandas().set_index(key_columns).sort_index()
    assert rescored.wolf_probability.to_numpy() == pytest.approx(
        scored.wolf_probability.to_numpy(), abs=1e-9
    )


def test_winner_model_predicts_held_out_games_without_data_leakage(spark, sample_dir):
    data = DataFolder(spark, sample_dir)
    scored = (
        queries.game_winner_model(spark, sample_dir)
        .toPandas()
        .set_index("episode_id")
        .sort_index()
    )
    held_out = scored[scored.held_out]
    assert (
        len(held_out) >= 100
        and area_under_curve(held_out.village_won, held_out.village_probability) >= 0.65
    )

    def mask_held_out(df, **columns):
        overrides = {
            name: F.expr(f"IF(episode_id % 5 = 0, {value}, {name})")
            for name, value in columns.items()
        }
        return df.withColumns(overrides)

    after_cutoff = "eliminated_during_day > 1 OR (eliminated_during_day = 1 AND eliminated_during_phase = 'Night')"
    players_df = mask_held_out(
        data.players,
        score="0",
        eliminated_during_day=f"IF({after_cutoff}, -1, eliminated_during_day)",
    )
    rescored = classifiers.game_winner_model(
        cohort_games(mask_held_out(data.episodes, final_day="99"), players_df)
    ).toPandas()
    probabilities = (
        rescored.set_index("episode_id").sort_index().village_probability.to_numpy()
    )
    assert probabilities == pytest.approx(
        scored.village_probability.to_numpy(), abs=1e-9
    )


@pytest.mark.parametrize(
    "query", [queries.wolf_detection_model, queries.game_winner_model]
)
def test_classifiers_return_valid_probabilities_on_single_class_and_messy_data(
    spark, messy_dir, tmp_path, query
):
    winners = [player(episode_id, "Ada", 0) for episode_id in (1, 5)]
    single_class_dir = export(
        tmp_path, game_episodes=map(episode, (1, 5)), game_players=winners
    )
    for data_dir in (single_class_dir, messy_dir):
        probabilities = [row[-1] for row in query(spark, data_dir).collect()]
        assert probabilities and all(
            0 < probability < 1 for probability in probabilities
        )


def test_style_clusters_explain_variance_in_exact_features(spark, data_dir):
    actions = get_exact_result("actions_with_model", data_dir)
    features = {
        "mean_message_length": actions.message.str.len().where(
            actions.action_type == "ChatAction"
        ),
        "abstain_share": (actions.target_id == "-1")
        .astype(float)
        .where(actions.action_type == "VoteAction"),
        "error_share": actions.error.fillna("") != "",
        "danger_share": actions.perceived_threat_level == "DANGER",
    }
    key_columns = ["episode_id", "actor_id"]
    expected = (
        actions.assign(**features).groupby(key_columns)[list(features)].mean().fillna(0)
    )
    clustered = (
        queries.play_style_clusters(spark, data_dir)
        .toPandas()
        .set_index(key_columns)
        .sort_index()
    )
    assert clustered[list(features)].to_numpy() == pytest.approx(expected.to_numpy())

    scaled = expected / expected.std()
    within_cluster_sse = (
        ((scaled - scaled.groupby(clustered["style"]).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert set(clustered["style"]) == set(range(5))
    assert within_cluster_sse <= 0.65 * ((scaled - scaled.mean()) ** 2).to_numpy().sum()
    assert clustered.groupby(list(features))["style"].nunique().max() == 1


@pytest.mark.parametrize(
    ("module", "query"),
    [
        (classifiers, queries.wolf_detection_model),
        (classifiers, queries.game_winner_model),
        (styles, queries.play_style_clusters),
    ],
)
def test_fit_raises_when_max_iterations_is_reached(
    spark, data_root, monkeypatch, module, query
):
    monkeypatch.setattr(module, "MAX_ITERATIONS", 2)
    with pytest.raises(RuntimeError, match="did not converge"):
        query(spark, str(data_root / "sf0.01"))
