"""Logistic regression models for wolf detection and winner prediction. Every fifth game is held out from training."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moonledger.functions.expressions import identifier, literal
from moonledger.operators.rows import aggregate, select_deduplicated
from moonledger.schemas import ACTION_KEY, PLAYER_KEY
from moonledger.sources.storage import truncate_lineage

# Hold out whole games to avoid data leakage between players in the same game.
IS_HELD_OUT = "episode_id % 5 = 0"

# Feature hashing handles unseen words, models and rules without a vocabulary and keeps the model size fixed.
_TOKEN_BUCKETS = 4096
_WORD_BUCKETS = 65_536

# Training should stop at the convergence tolerance. Reaching this iteration limit is an error.
MAX_ITERATIONS = 2000

_WORD_PATTERN = r"\p{L}+"


def wolf_detection_model(actions: DataFrame, players: DataFrame) -> DataFrame:
    """Predict each player's probability of being a wolf using only public information: chat and day votes."""
    players_with_team = players.filter("team IN ('Villagers', 'Werewolves')")
    labels = select_deduplicated(
        players_with_team,
        PLAYER_KEY,
        "model_name",
        "team = 'Werewolves' AS is_wolf",
        f"{IS_HELD_OUT} AS held_out",
    )
    join_keys = list(PLAYER_KEY)
    player_activity = (
        labels.join(_collect_hashed_words(actions), join_keys, "left")
        .join(_count_day_votes(actions), join_keys, "left")
        .fillna(0)
    )
    numeric_features = {
        "talk": "log1p(coalesce(array_size(vocabulary), 0))",
        "voting": "log1p(votes_cast)",
        "abstaining": "abstentions / (votes_cast + 1)",
        "accused": "log1p(votes_received)",
        "accused_per_ballot": "log1p(votes_received / (votes_cast + 1))",
        "silent": "vocabulary IS NULL AND votes_cast = 0",
    }
    predictions = _fit_and_predict(
        player_activity,
        labels.columns,
        "is_wolf",
        numeric_features,
        "coalesce(vocabulary, array())",
        penalty=1.0,
    )
    return predictions.withColumnRenamed("probability", "wolf_probability")


def game_winner_model(games: DataFrame) -> DataFrame:
    """Predict each game's probability of a village win from its rules, lineup and survivors after day 1."""
    eliminated_early = """(seat.eliminated_during_day = 0
        OR (seat.eliminated_during_day = 1 AND seat.eliminated_during_phase = 'Day'))"""
    early_game_states = games.selectExpr(
        "*",
        "winner_team = 'Villagers' AS village_won",
        f"{IS_HELD_OUT} AS held_out",
        f"filter(seats, seat -> {eliminated_early} IS NOT TRUE) AS remaining",
    )
    wolves, villagers, seers, doctors = (
        f"size(filter(remaining, seat -> seat.{condition}))"
        for condition in (
            "team = 'Werewolves'",
            "team = 'Villagers'",
            "role = 'Seer'",
            "role = 'Doctor'",
        )
    )
    numeric_features = {
        "wolves": wolves,
        "villagers": villagers,
        "seers": seers,
        "doctors": doctors,
        "no_wolves": f"{wolves} = 0",
        "log_balance": f"ln(({villagers} + 0.5) / ({wolves} + 0.5))",
    }
    rule_tokens = ", ".join(
        f"concat_ws('=', {literal(key)}, rules.{identifier(key)})"
        for key in games.schema["rules"].dataType.names
    )
    tokens = f"concat(array({rule_tokens}), transform(seats, seat -> concat_ws(':', seat.team, seat.model_name)))"
    output_columns = ["episode_id", "cohort_id", "village_won", "held_out"]
    predictions = _fit_and_predict(
        early_game_states,
        output_columns,
        "village_won",
        numeric_features,
        tokens,
        penalty=3.0,
    )
    return predictions.withColumnRenamed("probability", "village_probability")


def _collect_hashed_words(actions: DataFrame) -> DataFrame:
    """Collect the set of hashed chat words per player and game. Its size is bounded regardless of chat volume."""
    words_expr = f"regexp_extract_all(lower(message), {literal(_WORD_PATTERN)}, 0)"
    chat_words = actions.filter("action_type = 'ChatAction'").selectExpr(
        "*", f"explode(array_distinct({words_expr})) AS word"
    )
    hashed = chat_words.selectExpr(
        "episode_id",
        "actor_id AS player_id",
        f"pmod(hash(word), {_WORD_BUCKETS}) AS bucket",
    )
    return aggregate(hashed, PLAYER_KEY, vocabulary="collect_set(bucket)")


def _count_day_votes(actions: DataFrame) -> DataFrame:
    """Count day votes cast, votes received and abstentions per player and game."""
    votes = select_deduplicated(
        actions.filter("action_type = 'VoteAction' AND phase = 'Day'"),
        ACTION_KEY,
        "actor_id",
        "target_id",
    )
    unpivoted_votes = votes.selectExpr(
        "episode_id",
        "stack(2, actor_id, true, target_id = '-1', target_id, false, false) AS (player_id, is_voter, abstains)",
    )
    return aggregate(
        unpivoted_votes,
        PLAYER_KEY,
        votes_cast="count_if(is_voter)",
        votes_received="count_if(NOT is_voter)",
        abstentions="count_if(abstains)",
    )


def _fit_and_predict(
    rows: DataFrame,
    output_columns: list[str],
    label_column: str,
    measures: Mapping[str, str],
    tokens: str,
    penalty: float,
) -> DataFrame:
    """Fit a binary classifier on rows not ``held_out``; return ``output_columns`` and ``probability`` for all rows.

    The L2 penalty is divided by the training set size, so regularisation weakens as the training data grows.
    """
    feature_exprs = [f"double({expr}) AS {name}" for name, expr in measures.items()]
    examples = truncate_lineage(
        rows.selectExpr(
            *output_columns,
            f"double({label_column}) AS label",
            *feature_exprs,
            f"{tokens} AS tokens",
        )
    )
    train_count, positive_count = (
        examples.filter("NOT held_out")
        .selectExpr("count(*)", f"count_if({label_column})")
        .first()
    )
    if positive_count in (0, train_count):
        return examples.select(
            *output_columns,
            F.lit((positive_count + 1) / (train_count + 2)).alias("probability"),
        )

    feature_pipeline = PipelineModel(
        [
            HashingTF(
                inputCol="tokens", outputCol="token_counts", numFeatures=_TOKEN_BUCKETS
            ),
            Normalizer(inputCol="token_counts", outputCol="token_weights"),
            VectorAssembler(
                inputCols=[*measures, "token_weights"], outputCol="features"
            ),
        ]
    )
    encoded = feature_pipeline.transform(examples)
    estimator = LogisticRegression(
        regParam=penalty / train_count,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=1e-4,
    )
    model = estimator.fit(encoded.filter("NOT held_out"))
    if model.summary.totalIterations >= MAX_ITERATIONS:
        raise RuntimeError(
            f"The model of {label_column} did not converge in {MAX_ITERATIONS} iterations"
        )
    return encoded.select(
        *output_columns, F.unwrap_udt("features").alias("vector")
    ).selectExpr(*output_columns, _build_probability_expr(model))


def _build_probability_expr(model: LogisticRegressionModel) -> str:
    """Build a SQL expression that scores a sparse or dense ``vector`` column.

    ``model.transform`` serialises the training summary, which references the Spark session, to the executors. That
    fails in Spark 4.1 once the session has been used with an ``Observation``.
    """
    weights = f"from_json({literal(json.dumps(model.coefficients.toArray().tolist()))}, 'array<double>')"
    terms = f"transform(vector.values, (value, i) -> value * {weights}[coalesce(get(vector.indices, i), i)])"
    return f"1 / (1 + exp(-aggregate({terms}, {model.intercept!r}D, (total, term) -> total + term))) AS probability"
