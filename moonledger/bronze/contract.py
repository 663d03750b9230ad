"""Data contract checks that each file contains one completed, internally consistent game."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from moonledger.bronze.documents import extract_validation_fields
from moonledger.functions.expressions import literal
from moonledger.functions.json_values import as_integer, as_number, as_text, is_object
from moonledger.operators.rows import with_columns_no_pushdown
from moonledger.sources.landing import IS_EPISODE_FILE

IS_ACCEPTED = "verdict = 'accepted'"


@dataclass(frozen=True)
class Each:
    """Scope of a per-element check: the array expression, lambda variable name and error location format."""

    items: str
    name: str
    coordinate: str


@dataclass(frozen=True)
class ContractCheck:
    """A validation rule for the whole document or for each element of an array. A null result fails the check."""

    verdict: str
    complaint: str
    holds: str
    each: Each | None = None
    particulars: str = "''"

    def finding(self) -> str:
        """Build a SQL expression that returns ``<verdict>:<complaint> at <coordinate>``, or null if the check passes."""
        message = literal(f"{self.verdict}:{self.complaint}")
        each = self.each
        if each is None:
            return f"IF({self.holds}, NULL, concat({message}, {self.particulars}))"
        element_error = f"IF({self.holds}, NULL, concat({message}, ' at ', format_string({each.coordinate})))"
        first_error = f"get(array_compact(transform({each.items}, ({each.name}, place) -> {element_error})), 0)"
        return f"IF(forall({each.items}, {each.name} -> {self.holds}), NULL, {first_error})"


_EACH_STEP = Each("doc.steps", "step", "'step %s', place")
_EACH_TURN = Each(
    "turns", "turn", "'step %s, seat %s', turn.step_index, turn.seat_index"
)
_EACH_SEAT = Each("seats", "seat", "'seat %s', seat.seat_index")
_EACH_PLAYER = Each(
    "roster",
    "player",
    "'roster entry %s (%s, seat %s)', place, player.player_id, player.seat.seat_index",
)
_EACH_BATCH = Each("doc.info.MODERATOR_OBSERVATION", "batch", "'batch %s', place")
_EACH_WRAPPER = Each(
    "wrappers",
    "wrapper",
    "'batch %s, entry %s', wrapper.batch_index, wrapper.entry_index",
)


def _has_valid_keys(parent: str, keys: str) -> str:
    """Build a predicate that all keys are present and match any array or object type the schema declares."""
    return "({})".format(
        " AND ".join(f"{parent}.{key} IS NOT NULL" for key in keys.split())
    )


def _build_required_key_checks(
    section: str, parent: str, keys: str, each: Each | None = None
) -> list[ContractCheck]:
    return [
        ContractCheck(
            "envelope",
            f"{section} has no well-formed {key}",
            _has_valid_keys(parent, key),
            each,
        )
        for key in keys.split()
    ]


_ENVELOPE_CHECKS = (
    *_build_required_key_checks(
        "the root", "doc", "id schema_version configuration rewards steps info"
    ),
    ContractCheck(
        "envelope", "schema_version is not 1", f"{as_number('doc.schema_version')} = 1"
    ),
    ContractCheck(
        "envelope", "configuration is no object", is_object("doc.configuration")
    ),
    *_build_required_key_checks(
        "info", "doc.info", "EpisodeId GAME_END MODERATOR_OBSERVATION"
    ),
    ContractCheck(
        "envelope",
        "EpisodeId is no integer",
        f"{as_integer('doc.info.EpisodeId')} IS NOT NULL",
    ),
    *_build_required_key_checks(
        "GAME_END", "ending", "all_players all_players_and_role scores winner_ids"
    ),
    *_build_required_key_checks(
        "GAME_END", "ending", "winner_team last_day last_phase"
    ),
    ContractCheck(
        "envelope",
        "steps or the roster is empty",
        "size(doc.steps) > 0 AND size(roster) > 0",
    ),
    *_build_required_key_checks(
        "a player",
        "player.entry",
        "id alive eliminated_during_day eliminated_during_phase agent",
        _EACH_PLAYER,
    ),
    *_build_required_key_checks(
        "an agent", "player.entry.agent", "id role display_name", _EACH_PLAYER
    ),
)

_SEAT_CHECKS = (
    ContractCheck(
        "seats",
        "the step is not as wide as the roster",
        "size(step) = size(roster)",
        _EACH_STEP,
    ),
    ContractCheck(
        "seats",
        "the observation is incomplete",
        f"turn.is_well_formed AND (turn.observer IS NULL OR {_has_valid_keys('turn.observer', 'player_id role team')})",
        _EACH_TURN,
    ),
    ContractCheck(
        "seats",
        "the observed player, role or team changes",
        "size(filter(seats, other -> other.seat_index = seat.seat_index)) = 1",
        _EACH_SEAT,
    ),
    ContractCheck(
        "seats",
        "seats and roster ids do not pair one-to-one",
        "player.seat IS NOT NULL AND size(filter(roster, other -> other.player_id <=> player.player_id)) = 1",
        _EACH_PLAYER,
    ),
)

_PLAYER_REWARD_EXPR = "get(doc.rewards, int(player.seat.seat_index))"

_RESULT_CHECKS = (
    ContractCheck(
        "result",
        "there are not as many rewards as players",
        "size(doc.rewards) = size(roster)",
    ),
    ContractCheck(
        "result",
        "the final id or role contradicts the observations",
        f"""{as_text("player.entry.agent.id")} <=> player.player_id
            AND {as_text("player.entry.agent.role")} <=> player.seat.role
            AND player.final_role IS NOT NULL AND {as_text("player.final_role")} <=> player.seat.role""",
        _EACH_PLAYER,
    ),
    ContractCheck(
        "result",
        "the score is missing or differs from the seat's reward",
        f"""{as_number("player.score")} = {as_number(_PLAYER_REWARD_EXPR)}
            OR (is_variant_null(player.score) AND is_variant_null({_PLAYER_REWARD_EXPR}))""",
        _EACH_PLAYER,
    ),
)

_ACTION_CHECKS = (
    ContractCheck(
        "action",
        "the action has no action_type",
        """NOT turn.acts OR to_json(turn.action.action_type) NOT IN ('null', 'false', '0', '""', '[]', '{}')""",
        _EACH_TURN,
    ),
    ContractCheck(
        "action",
        "actor_id is not the seat's player",
        """NOT turn.acts OR exists(seats,
            seat -> seat.seat_index = turn.seat_index AND seat.player_id = turn.action.kwargs.actor_id)""",
        _EACH_TURN,
    ),
)

_EVENT_CHECKS = (
    ContractCheck(
        "event",
        "there are not as many moderator batches as steps",
        f"size({_EACH_BATCH.items}) = size(doc.steps)",
    ),
    ContractCheck("event", "the batch is no list", "batch IS NOT NULL", _EACH_BATCH),
    ContractCheck(
        "event", "the wrapper has no data_type", "wrapper.is_typed", _EACH_WRAPPER
    ),
    ContractCheck(
        "event",
        "json_str is no strict object with an event_name",
        "wrapper.event.is_named",
        _EACH_WRAPPER,
    ),
    ContractCheck(
        "event",
        "game_start contradicts the observations",
        f"""forall(wrapper.event.role_cards, card -> {_has_valid_keys("card", "player_id role team")}
            AND exists(seats, seat -> seat.player_id = {as_text("card.player_id")}
                AND seat.role <=> {as_text("card.role")} AND seat.team <=> {as_text("card.team")}))""",
        _EACH_WRAPPER,
    ),
)

# Ordered by precedence. Evaluation stops at the first failure, so each check can assume the earlier ones passed.
CHECKS = (
    ContractCheck("encoding", "the file is not UTF-8", "is_utf8"),
    ContractCheck(
        "limit",
        "the file cannot be judged within ",
        "exceeded_limit IS NULL",
        particulars="exceeded_limit",
    ),
    ContractCheck(
        "json",
        "the file is not exactly one strict JSON value with finite numbers",
        "is_strict",
    ),
    *_ENVELOPE_CHECKS,
    *_SEAT_CHECKS,
    *_RESULT_CHECKS,
    *_ACTION_CHECKS,
    *_EVENT_CHECKS,
)


def validate_documents(files: DataFrame, allow_overflow: bool = False) -> DataFrame:
    """Parse and validate each ``*.json`` file, adding ``verdict``, the rejection ``detail`` and ``episode_id``."""
    documents = extract_validation_fields(files.filter(IS_EPISODE_FILE), allow_overflow)
    checked = documents.selectExpr(
        "*", f"coalesce({', '.join(check.finding() for check in CHECKS)}) AS finding"
    )
    result_columns = {
        "verdict": "coalesce(substring_index(finding, ':', 1), 'accepted')",
        "detail": "substring(finding, instr(finding, ':') + 1)",
        "episode_id": as_integer("doc.info.EpisodeId"),
    }
    return with_columns_no_pushdown(checked, result_columns).drop("finding")


def get_accepted_documents(files: DataFrame) -> DataFrame:
    """Return the parsed files that pass every check."""
    return validate_documents(files).filter(IS_ACCEPTED)


def get_file_validation_results(files: DataFrame) -> DataFrame:
    """Return the validation result of each ``*.json`` file, with the first failed check and its location if rejected."""
    return validate_documents(files).selectExpr(
        "source_path AS path", "verdict", "detail"
    )
