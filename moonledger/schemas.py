"""Schemas and logical keys of the stored tables. The library never infers input schemas."""

from __future__ import annotations

from collections.abc import Mapping


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


EPISODE = {
    "episode_id": "bigint",
    "uuid": "string",
    "name": "string",
    "title": "string",
    "game_version": "string",
    "module_version": "string",
    "schema_version": "bigint",
    "rng_start": "bigint",
    "configuration_json": "string",
    "winner_team": "string",
    "final_day": "bigint",
    "final_phase": "string",
    "terminated_with_agent_error": "boolean",
    "source_path": "string",
    "source_sha256": "string",
    "source_bytes": "bigint",
}

PLAYER = {
    "episode_id": "bigint",
    "player_id": "string",
    "seat_index": "bigint",
    "model_name": "string",
    "role": "string",
    "team": "string",
    "role_params_json": "string",
    "is_alive_final": "boolean",
    "eliminated_during_day": "bigint",
    "eliminated_during_phase": "string",
    "score": "double",
    "is_winner": "boolean",
}

ACTION = {
    "episode_id": "bigint",
    "step_index": "bigint",
    "seat_index": "bigint",
    "actor_id": "string",
    "action_type": "string",
    "day": "bigint",
    "phase": "string",
    "target_id": "string",
    "message": "string",
    "reasoning": "string",
    "perceived_threat_level": "string",
    "prompt_tokens": "bigint",
    "completion_tokens": "bigint",
    "reported_cost": "double",
    "error": "string",
    "kwargs_json": "string",
    "source_path": "string",
    "source_sha256": "string",
    "raw_prompt_pointer": "string",
    "raw_completion_pointer": "string",
}

EVENT = {
    "episode_id": "bigint",
    "batch_index": "bigint",
    "entry_index": "bigint",
    "data_type": "string",
    "event_name": "string",
    "source": "string",
    "created_at_raw": "string",
    "day": "bigint",
    "phase": "string",
    "detailed_phase": "string",
    "public": "boolean",
    "visible_to": "array<string>",
    "visible_in_ui": "boolean",
    "description": "string",
    "data_json": "string",
}

# The four record arrays in a bronze bundle.
RECORDS = {"episodes": EPISODE, "players": PLAYER, "actions": ACTION, "events": EVENT}

BUNDLE = {
    "source_path": "string",
    "source_sha256": "string",
    "episode_id": "bigint",
    **{name: f"array<struct<{to_ddl(columns)}>>" for name, columns in RECORDS.items()},
}

SILVER = {
    "episodes": EPISODE,
    "players": {**PLAYER, "is_alive_winner": "boolean"},
    "actions": ACTION,
    "events": {**EVENT, "created_at": "timestamp"},
}

ARCHIVED_FILE = {
    "path": "string",
    "modification_time": "timestamp",
    "content": "binary",
}

WRAPPER = {
    "episode_id": "bigint",
    "batch_index": "bigint",
    "entry_index": "bigint",
    "data_type": "string",
    "json_str": "string",
}

# Rows of a silver table that share a key are duplicates.
PLAYER_KEY = ("episode_id", "player_id")
ACTION_KEY = ("episode_id", "step_index", "seat_index")
EVENT_KEY = ("episode_id", "batch_index", "entry_index")
SILVER_KEYS = {
    "episodes": ("episode_id",),
    "players": PLAYER_KEY,
    "actions": ACTION_KEY,
    "events": EVENT_KEY,
}
