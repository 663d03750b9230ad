"""Decode moderator events, which are stored as nested JSON strings in the log's wrappers."""

from __future__ import annotations

from collections.abc import Iterable

from moonledger.functions.compaction import trimmed_payload
from moonledger.functions.expressions import is_in
from moonledger.functions.json_values import (
    as_text,
    rare_field,
    extract_typed_fields,
    preprocess_json_numbers,
)
from moonledger.game import ARCHIVED_KWARGS, EVENT_NAME_BY_ACTION_TYPE

_EVENT_SCHEMA = """
    event_name string, source string, created_at string, day bigint, phase string, detailed_phase string,
    public boolean, visible_to array<string>, visible_in_ui boolean, description string, data variant"""


def decode_event(json_str: str) -> str:
    """Build a SQL expression that parses an event's fields. Missing or mistyped fields are null."""
    return extract_typed_fields(preprocess_json_numbers(json_str), _EVENT_SCHEMA)


def build_event_columns(
    event: str, data_type: str, audit_keys: Iterable[str]
) -> dict[str, str]:
    """Build the output column expressions for a decoded event. ``data_json`` is trimmed but not yet compacted.

    Action telemetry descriptions only duplicate the payload, including the prompt, so they are set to null. All other
    descriptions are kept: they are narrative text, and the only content of requests that have no payload.
    """
    is_action_telemetry = f"{data_type} = 'dict' AND {is_in(f'{event}.event_name', EVENT_NAME_BY_ACTION_TYPE.values())}"
    has_prompt = " OR ".join(
        f"{rare_field(f'{event}.data', key)} IS NOT NULL" for key in ARCHIVED_KWARGS
    )

    def copy_fields(*names: str) -> dict[str, str]:
        return {name: f"{event}.{name}" for name in names}

    def extract_text_fields(*names: str) -> dict[str, str]:
        return {name: as_text(f"{event}.{name}") for name in names}

    return {
        "data_type": as_text(data_type),
        **extract_text_fields("event_name", "source"),
        "created_at_raw": as_text(f"{event}.created_at"),
        **copy_fields("day"),
        **extract_text_fields("phase", "detailed_phase"),
        **copy_fields("public", "visible_to", "visible_in_ui"),
        "description": f"IF(({is_action_telemetry}) OR {has_prompt}, NULL, {as_text(f'{event}.description')})",
        "data_json": trimmed_payload(f"{event}.data", audit_keys),
    }
