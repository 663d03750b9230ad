"""Parse episode files into nested columns.

Each file contains a whole game, so parsing, validation and normalisation are stateless and need no shuffle. They are
plain projections that run in the JVM and work on both batch and streaming DataFrames.

Nearly all of a file is text that most jobs do not need. It stays in the ``parsed`` column, and jobs extract what they
need with ``ACTIONS_EXPR``, ``OBSERVATIONS_EXPR`` or ``MODERATOR_LOG_EXPR``; all other columns are small.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from moonledger.functions.expressions import let, record
from moonledger.functions.json_values import (
    as_text,
    exceeded_limit,
    is_empty_object,
    is_object,
    parse_json_strict,
    cast_parsed_value,
    rare_field,
)

# Leaf fields are VARIANT wherever the contract checks their presence or JSON type.
_ENVELOPE_SCHEMA = """struct<
    id: variant, schema_version: variant, name: string, title: string, version: string, module_version: string,
    configuration: variant,
    rewards: array<variant>,
    steps: array<array<struct<>>>,
    info: struct<
        EpisodeId: variant,
        MODERATOR_OBSERVATION: array<array<struct<>>>,
        GAME_END: struct<
            all_players: array<struct<
                id: variant, alive: variant, eliminated_during_day: variant, eliminated_during_phase: variant,
                agent: struct<id: variant, role: variant, display_name: variant, role_params: variant>
            >>,
            all_players_and_role: map<string, variant>, scores: map<string, variant>, winner_ids: array<string>,
            winner_team: variant, last_day: variant, last_phase: variant, terminated_with_agent_error: variant
        >
    >
>"""

_IDENTITY_SCHEMA = "struct<player_id: variant, role: variant, team: variant>"

_STRIP_BOM_EXPR = (
    "IF(substring(content, 1, 3) = X'EFBBBF', substring(content, 4), content)"
)


def _read_nested_array(path: str, element_schema: str) -> str:
    return cast_parsed_value("parsed", f"array<array<struct<{element_schema}>>>", path)


def _flatten_with_indexes(
    nested_array: str, outer_index: str, inner_index: str, fields: dict[str, str]
) -> str:
    """Flatten a nested array into structs with both indexes; ``fields`` expressions reference each element as ``cell``."""
    element = record({outer_index: "bigint(i)", inner_index: "bigint(j)", **fields})
    return f"flatten(transform({nested_array}, (cells, i) -> transform(cells, (cell, j) -> {element})))"


def _flatten_turns(element_schema: str, **fields: str) -> str:
    return _flatten_with_indexes(
        _read_nested_array(".steps", element_schema), "step_index", "seat_index", fields
    )


def _flatten_wrappers(element_schema: str, **fields: str) -> str:
    return _flatten_with_indexes(
        _read_nested_array(".info.MODERATOR_OBSERVATION", element_schema),
        "batch_index",
        "entry_index",
        fields,
    )


def _is_non_empty_action(action: str) -> str:
    """Build a predicate that the action is present and is neither ``null`` nor ``{}``."""
    return f"({action} IS NOT NULL AND (is_variant_null({action}) OR {is_empty_object(action)}) IS NOT TRUE)"


# Arrays of (step_index, seat_index, action), (step_index, seat_index, observation) and
# (batch_index, entry_index, data_type, json_str) structs, respectively.
ACTIONS_EXPR = f"filter({_flatten_turns('action: variant', action='cell.action')}, turn -> {_is_non_empty_action('turn.action')})"
OBSERVATIONS_EXPR = f"""filter(
    {_flatten_turns("observation: struct<raw_observation: variant>", observation="cell.observation.raw_observation")},
    turn -> {is_object("turn.observation")})"""
MODERATOR_LOG_EXPR = _flatten_wrappers(
    "data_type: string, json_str: string",
    data_type="cell.data_type",
    json_str="cell.json_str",
)


def parse_files(files: DataFrame, allow_overflow: bool = False) -> DataFrame:
    """Convert ``path`` and ``content`` to source metadata, ``text`` and ``parsed`` (null if strict JSON parsing fails)."""
    decoded = files.selectExpr(
        "path AS source_path",
        "sha2(content, 256) AS source_sha256",
        "bigint(octet_length(content)) AS source_bytes",
        f"try_validate_utf8(string({_STRIP_BOM_EXPR})) AS text",
    )
    return decoded.selectExpr(
        "*", f"{parse_json_strict('text', allow_overflow)} AS parsed"
    ).selectExpr(
        "*",
        "text IS NOT NULL AS is_utf8",
        f"IF(parsed IS NULL, {exceeded_limit('text')}, NULL) AS exceeded_limit",
    )


def extract_validation_fields(
    files: DataFrame, allow_overflow: bool = False
) -> DataFrame:
    """Parse files and extract the fields the contract validates. Malformed values become null and never raise.

    * ``doc``: the document without the contents of its steps and log, and ``ending``, its final result;
    * ``turns``: the observation's player identity and the acting player for each step and seat;
    * ``wrappers``: type and event name presence flags, and any role assignment, for each moderator log entry;
    * ``seats``: the distinct (seat, player, role, team) combinations in the observations;
    * ``roster``: the final roster, each entry with its observed ``seat`` and its ``score``.

    Seat assignments cannot be derived from the configured agents, because names and roles are shuffled after set-up.
    """
    documents = parse_files(files, allow_overflow).selectExpr(
        "*",
        "parsed IS NOT NULL AS is_strict",
        f"{cast_parsed_value('parsed', _ENVELOPE_SCHEMA)} AS doc",
        f"{_build_turns_expr()} AS turns",
        f"{_build_wrappers_expr()} AS wrappers",
    )
    with_seats = documents.selectExpr(
        "*", "doc.info.GAME_END AS ending", f"{_build_seats_expr()} AS seats"
    )
    return with_seats.selectExpr("*", f"{_build_roster_expr()} AS roster")


def _build_turns_expr() -> str:
    raw_observation = partial(rare_field, "cell.observation", "raw_observation")
    # Any non-null value casts to a string, which distinguishes a malformed observation from a missing one.
    observation_text = f"IF({is_object('cell.observation')}, {raw_observation('string')}, {as_text('cell.observation')})"
    return _flatten_turns(
        "action: variant, observation: variant",
        is_well_formed=f"cell IS NOT NULL AND ({raw_observation('struct<>')} IS NOT NULL OR {observation_text} IS NULL)",
        observer=raw_observation(_IDENTITY_SCHEMA),
        acts=_is_non_empty_action("cell.action"),
        action="try_cast(cell.action AS struct<action_type: variant, kwargs: struct<actor_id: string>>)",
    )


def _build_wrappers_expr() -> str:
    event_name = cast_parsed_value("strict", "variant", ".event_name")
    is_game_start = f"{as_text(event_name)} <=> 'game_start'"
    event_fields = {
        "is_named": f"{event_name} IS NOT NULL",
        "role_cards": f"IF({is_game_start}, array({cast_parsed_value('strict', _IDENTITY_SCHEMA, '.data')}), array())",
    }
    # Reject an object-valued json_str: once cast to a string, it would look like valid event JSON.
    event = f"IF(unquoted[i][j].json_str IS NULL, {parse_json_strict('cell.json_str')}, NULL)"
    wrappers = _flatten_wrappers(
        "data_type: variant, json_str: string",
        is_typed="cell.data_type IS NOT NULL",
        event=let("strict", event, record(event_fields)),
    )
    return let(
        "unquoted",
        _read_nested_array(".info.MODERATOR_OBSERVATION", "json_str: struct<>"),
        wrappers,
    )


def _build_seats_expr() -> str:
    identity_fields = {
        name: as_text(f"turn.observer.{name}") for name in ("player_id", "role", "team")
    }
    seat_struct = record({"seat_index": "turn.seat_index", **identity_fields})
    return f"array_distinct(transform(filter(turns, turn -> turn.observer IS NOT NULL), turn -> {seat_struct}))"


def _build_roster_expr() -> str:
    player_fields = {
        "player_id": "entry_id",
        "entry": "entry",
        "seat": "get(filter(seats, seat -> seat.player_id <=> entry_id), 0)",
        "final_role": "ending.all_players_and_role[entry_id]",
        "score": "ending.scores[entry_id]",
    }
    return f"transform(ending.all_players, entry -> {let('entry_id', as_text('entry.id'), record(player_fields))})"
