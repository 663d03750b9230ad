"""Play style features and k-means clustering."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moonledger.game import HAS_ERROR
from moonledger.operators.rows import aggregate, select_deduplicated
from moonledger.schemas import ACTION_KEY
from moonledger.silver.roster import join_player
from moonledger.sources.storage import truncate_lineage

# K-means runs until the centroids converge. Reaching this iteration limit is an error.
MAX_ITERATIONS = 2000

# Each feature is the mean of a per-action expression, which is null for actions it does not apply to.
_FEATURE_EXPRS = {
    "mean_message_length": "IF(action_type = 'ChatAction', char_length(message), NULL)",
    "abstain_share": "IF(action_type = 'VoteAction', int(target_id <=> '-1'), NULL)",
    "error_share": f"int({HAS_ERROR})",
    "danger_share": "int(perceived_threat_level <=> 'DANGER')",
}


def compute_play_style_features(actions: DataFrame, players: DataFrame) -> DataFrame:
    """Compute mean message length and abstention, error and perceived-danger rates per game and actor."""
    action_features = select_deduplicated(
        actions,
        ACTION_KEY,
        "actor_id",
        *[f"{expr} AS {name}" for name, expr in _FEATURE_EXPRS.items()],
    )
    actor_features = aggregate(
        action_features,
        ["episode_id", "actor_id"],
        **{name: f"coalesce(avg({name}), 0)" for name in _FEATURE_EXPRS},
    )
    features_with_model = join_player(actor_features, players, "actor_id", "model_name")
    return features_with_model.select(
        "episode_id", "actor_id", "model_name", *_FEATURE_EXPRS
    )


def play_style_clusters(
    actions: DataFrame, players: DataFrame, num_clusters: int = 5, seed: int = 7
) -> DataFrame:
    """Add a k-means cluster label, ``style``, to the output of :func:`compute_play_style_features`.

    Features are scaled to unit standard deviation for clustering.
    """
    features = truncate_lineage(compute_play_style_features(actions, players))
    stddevs = features.selectExpr(
        *[
            f"IF(min({name}) < max({name}), std({name}), 0) AS {name}"
            for name in _FEATURE_EXPRS
        ]
    )
    scaled_columns = [
        F.col(name) / stddev
        for name, stddev in stddevs.first().asDict().items()
        if stddev
    ]
    if not scaled_columns:
        return features.withColumn("style", F.lit(0))
    scaled_features = features.withColumn(
        "features", array_to_vector(F.array(*scaled_columns))
    )
    kmeans_model = KMeans(
        k=num_clusters, seed=seed, maxIter=MAX_ITERATIONS, predictionCol="style"
    ).fit(scaled_features)
    if kmeans_model.summary.numIter >= MAX_ITERATIONS:
        raise RuntimeError(
            f"The styles did not converge in {MAX_ITERATIONS} iterations"
        )
    return kmeans_model.transform(scaled_features).drop("features")
