"""Speaking and voting orders recorded by the moderator, and their validity intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame

from moonledger.functions.json_values import extract_payload_fields
from moonledger.operators.rows import aggregate, with_columns_no_pushdown
from moonledger.operators.sequences import Ordering

# A turn order applies to one action category in one phase of one day, until the next order with the same key.
SCOPE_KEY = ("episode_id", "day", "phase", "action_category")

# Log position. An action with no matching event gets entry -1, so it sorts before all events in its step.
POSITION_COLUMNS = ("step_index", "log_entry")

VOTE_CATEGORY = "IF(phase = 'Night', 'wolf_vote', 'village_vote')"


def extract_turn_orders(events: DataFrame) -> DataFrame:
    """Return each non-empty ``player_order`` with its scope key and log position, deduplicated within each batch."""
    order_events = with_columns_no_pushdown(
        events.filter("event_name IN ('discussion_order', 'vote_order')"),
        {
            "listed": extract_payload_fields(
                "chat_order_of_player_ids array<string>, vote_order_of_player_ids array<string>"
            )
        },
    )
    orders = order_events.selectExpr(
        "*",
        "batch_index AS step_index",
        f"IF(event_name = 'vote_order', {VOTE_CATEGORY}, 'discussion') AS action_category",
        "coalesce(listed.chat_order_of_player_ids, listed.vote_order_of_player_ids) AS player_order",
    ).filter("size(player_order) > 0")
    return aggregate(
        orders, [*SCOPE_KEY, "step_index", "player_order"], log_entry="min(entry_index)"
    )


def turn_order_intervals(events: DataFrame) -> DataFrame:
    """Return each turn order with the log position of the next order in its scope, or null if there is none."""
    with_successor = Ordering(SCOPE_KEY, POSITION_COLUMNS).with_next(
        extract_turn_orders(events), "successor"
    )
    return with_successor.selectExpr(
        "episode_id",
        "step_index AS batch_index",
        "log_entry AS entry_index",
        "day",
        "phase",
        "action_category AS order_category",
        "player_order",
        "successor.step_index AS next_batch_index",
        "successor.log_entry AS next_entry_index",
    )
