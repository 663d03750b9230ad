"""Assemble the timeline from markers, groups, players and action text, and query it by game."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moonledger.functions.expressions import alias_expressions, let
from moonledger.operators.rows import aggregate, union_by_name
from moonledger.operators.sequences import get_chunk_size
from moonledger.sources.storage import truncate_lineage
from moonledger.timeline.groups import marker_groups, phase_start_markers
from moonledger.timeline.markers import (
    GAME_ROW,
    to_markers,
    sessionize_actions_and_outcomes,
)
from moonledger.timeline.outcomes import NO_TARGET

ACTION_DETAILS = {
    "reasoning": "string",
    "message": "string",
    "perceived_threat_level": "string",
    "prompt_tokens": "bigint",
    "completion_tokens": "bigint",
    "reported_cost": "double",
    "error": "string",
}

TIMELINE = {
    "episode_id": "bigint",
    "marker_id": "string",
    "marker_kind": "string",
    "action_id": "string",
    "group_id": "string",
    "group_order": "int",
    "group_label": "string",
    "phase_label": "string",
    "display_player_id": "string",
    "display_seat_index": "bigint",
    "player_label": "string",
    "actor_id": "string",
    "model_name": "string",
    "role": "string",
    "team": "string",
    "target_id": "string",
    "target_label": "string",
    "action_type": "string",
    "action_category": "string",
    "action_label": "string",
    "is_vote": "boolean",
    "day": "bigint",
    "phase": "string",
    "detailed_phase": "string",
    "action_round": "bigint",
    "step_index": "bigint",
    "batch_index": "bigint",
    "entry_index": "bigint",
    "created_at": "timestamp",
    "outcome_type": "string",
    "outcome_description": "string",
    "grouping_status": "string",
    "timestamp_status": "string",
    **ACTION_DETAILS,
}

# Rows with no matching player on the roster sort after all real seats.
UNKNOWN_SEAT_INDEX = 999

ANCHOR_LABEL = "display_player_id || ' · ' || model_name"
PLAYER_LABEL = f"""IF(display_player_id = '{GAME_ROW}', 'Game outcome',
                      display_player_id || ' · ' || nvl(model_name, 'Unknown model'))"""

# A slice includes text columns, so it spans fewer steps than a chunk of narrow rows.
_SLICES_PER_CHUNK = 8

_IS_ACTION = "marker_kind = 'action'"
_IS_ANCHOR = "marker_kind = 'roster'"
_OUTPUT_EXPRS = {
    "marker_id": f"IF({_IS_ANCHOR}, concat_ws(':', marker_id, display_player_id), marker_id)",
    "action_id": f"IF({_IS_ACTION}, marker_id, NULL)",
    "display_seat_index": f"IF({_IS_ANCHOR}, player_seat, nvl(player_seat, {UNKNOWN_SEAT_INDEX}))",
    "player_label": f"IF({_IS_ANCHOR}, {ANCHOR_LABEL}, {PLAYER_LABEL})",
    "target_label": f"IF(target_id = '-1', IF({_IS_ACTION}, 'Abstain', '{NO_TARGET}'), target_id)",
    "step_index": f"IF({_IS_ANCHOR}, NULL, step_index)",
}


def game_timeline(
    actions: DataFrame, events: DataFrame, players: DataFrame
) -> DataFrame:
    """Build every game's action, outcome and roster markers, enriched with player details and full action text.

    All ordering is done on narrow rows. Text columns are shuffled once, and the result keeps that partitioning: each
    game is in one partition, except for very long games, which are sliced across several.
    """
    return _assemble_timeline(actions, events, players, texts=actions)


def chart_rows(actions: DataFrame, events: DataFrame, players: DataFrame) -> DataFrame:
    """Build the timeline without action text or usage metrics."""
    return _assemble_timeline(actions, events, players, texts=actions.limit(0)).drop(
        *ACTION_DETAILS
    )


def roster_anchors(timeline: DataFrame) -> DataFrame:
    """Return the invisible markers that keep inactive and eliminated players on the axis of a single-phase chart."""
    marker_columns = (
        "episode_id",
        "marker_id",
        "marker_kind",
        "group_id",
        "group_order",
        "group_label",
        "phase_label",
    )
    player_columns = (
        "display_player_id",
        "display_seat_index",
        "player_label",
        "model_name",
        "role",
        "team",
    )
    other_columns = ("action_label", "is_vote", "day", "phase", "grouping_status")
    return timeline.filter(_IS_ANCHOR).select(
        *marker_columns, *player_columns, *other_columns
    )


def cluster_by_game(timeline: DataFrame) -> DataFrame:
    """Sort a :func:`game_timeline` within partitions (no shuffle) so Parquet statistics allow data skipping by game."""
    return timeline.sortWithinPartitions("episode_id", "group_order")


def timeline_view(
    timeline: DataFrame, episode_id: int, phase_label: str | None = None
) -> DataFrame:
    """Filter to one game and optionally one phase, such as ``Day 1``. Both are bound as literals, never parsed as SQL."""
    game_rows = _filter_by_episode(timeline, episode_id)
    return (
        game_rows
        if phase_label is None
        else game_rows.filter(F.col("phase_label") == phase_label)
    )


def episode_timeline(
    actions: DataFrame, events: DataFrame, players: DataFrame, episode_id: int
) -> DataFrame:
    """Compute one game's timeline directly from the silver tables, reading only that game's rows."""
    actions, events, players = (
        _filter_by_episode(df, episode_id) for df in (actions, events, players)
    )
    return game_timeline(actions, events, players)


def _assemble_timeline(
    actions: DataFrame, events: DataFrame, players: DataFrame, texts: DataFrame
) -> DataFrame:
    """Look up each marker's group, player and text in its slice's arrays. Anchors explode to one row per player.

    IDs and labels are built only after the shuffle into slices. Each lookup is a separate column, so column pruning
    avoids reading or shuffling text and groups that the caller does not use.
    """
    sessionized = truncate_lineage(sessionize_actions_and_outcomes(actions, events))
    slices = _build_slices(
        sessionized,
        truncate_lineage(marker_groups(to_markers(sessionized))),
        players,
        texts,
    )

    def lookup_expr(name: str, key: str) -> str:
        return f"get({name}s, int(array_position({name}_keys, {key})) - 1)"

    marker_texts_expr = f"transform(markers, marker -> {lookup_expr('text', 'struct(marker.step_index, marker.seat_index)')})"
    key_exprs = {"group_keys": "groups.key", "player_keys": "players.key"}
    exploded = (
        slices.selectExpr(
            "*",
            *alias_expressions(key_exprs),
            f"{let('text_keys', 'texts.key', marker_texts_expr)} AS own_texts",
        )
        .selectExpr("*", "posexplode(markers) AS (position, marker)")
        .selectExpr("*", "marker.*", "own_texts[position] AS text")
    )
    markers = to_markers(exploded, "text", "groups", "players", *key_exprs)
    players_expr = f"IF({_IS_ANCHOR}, players, array({lookup_expr('player', 'display_player_id')}))"
    enriched = markers.selectExpr(
        "*",
        f"{lookup_expr('group', 'group_id')} AS group",
        f"explode({players_expr}) AS player",
    )
    flattened = enriched.selectExpr(
        "*", "group.*", "text.*", "player.*", "player.key AS player_id"
    )
    flattened = flattened.withColumn(
        "display_player_id", F.coalesce("display_player_id", "player_id")
    )
    return flattened.selectExpr(
        *alias_expressions({name: _OUTPUT_EXPRS.get(name, name) for name in TIMELINE})
    )


def _build_slices(
    markers: DataFrame, groups: DataFrame, players: DataFrame, texts: DataFrame
) -> DataFrame:
    """Build one row per game and bounded step range, with ``markers``, ``groups``, ``players`` and ``texts`` arrays.

    Groups and the roster are replicated to each slice that needs them, so a long game does not become a hot key.
    Partial aggregation deduplicates heavily repeated actions before the shuffle.
    """
    slice_size = max(get_chunk_size(markers.sparkSession) // _SLICES_PER_CHUNK, 1)
    slice_expr = f"step_index DIV {slice_size} AS slice"
    markers_with_anchors = union_by_name([markers, phase_start_markers(groups)])
    replicated_groups = groups.selectExpr(
        "episode_id",
        f"explode(array_distinct(transform(steps, step -> step DIV {slice_size}))) AS slice",
        "struct(group_id AS key, group_order, group_label, phase_label) AS group",
    )
    player_expr = "struct(player_id AS key, seat_index AS player_seat, model_name, role, team) AS player"
    rosters = aggregate(
        union_by_name(
            [players.selectExpr("episode_id", player_expr), replicated_groups]
        ),
        ["episode_id"],
        roster="collect_set(player)",
        slices="collect_set(slice)",
    )
    details_expr = f"struct(struct(step_index, seat_index) AS key, {', '.join(ACTION_DETAILS)}) AS text"
    slice_inputs = [
        markers_with_anchors.selectExpr(
            "episode_id", slice_expr, "struct(* EXCEPT (episode_id)) AS marker"
        ),
        replicated_groups,
        rosters.selectExpr("episode_id", "explode(slices) AS slice", "roster"),
        texts.selectExpr("episode_id", slice_expr, details_expr),
    ]
    return aggregate(
        union_by_name(slice_inputs),
        ["episode_id", "slice"],
        markers="collect_list(marker)",
        groups="collect_list(group)",
        players="flatten(collect_list(roster))",
        texts="collect_set(text)",
    )


def _filter_by_episode(df: DataFrame, episode_id: int) -> DataFrame:
    return df.filter(F.col("episode_id") == episode_id)
