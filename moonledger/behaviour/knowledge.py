"""Point-in-time player knowledge at each action, for evaluating decisions without look-ahead bias."""

from __future__ import annotations

from pyspark.sql import DataFrame

from moonledger.functions.json_values import extract_payload_fields
from moonledger.operators.rows import aggregate, select_deduplicated
from moonledger.operators.sequences import Ordering
from moonledger.schemas import ACTION_KEY, EVENT_KEY

# Every event belongs to the null topic; an inspection result also has its target as a topic.
_EXPLODE_TOPICS_EXPR = "explode(array_distinct(array(NULL, target_id))) AS topic"


def player_knowledge_at_action(actions: DataFrame, events: DataFrame) -> DataFrame:
    """For each action, summarise the events its actor saw in earlier steps and what they revealed about its target.

    To avoid a pairwise join of actions and events, events are partitioned by viewer (null for public events) and topic.
    Each action does an as-of lookup in its two to four relevant partitions, and the results are aggregated.
    """
    inspection_expr = f"IF(event_name = 'inspect_result', {extract_payload_fields('target_id string, team string')}, NULL)"
    visible_events = select_deduplicated(
        events.filter("public OR size(visible_to) > 0"),
        EVENT_KEY,
        "IF(public, array(NULL), array_distinct(array_compact(visible_to))) AS viewers",
        f"{inspection_expr} AS inspection",
    )
    exploded_events = visible_events.selectExpr(
        "*", "inspection.*", "explode(viewers) AS viewer"
    ).selectExpr(
        "*",
        _EXPLODE_TOPICS_EXPR,
        "batch_index AS step_index",
        "1L AS known",
        "struct(batch_index, entry_index, team) AS newest",
    )
    deduplicated_actions = select_deduplicated(
        actions, ACTION_KEY, "actor_id", "target_id"
    )
    exploded_actions = deduplicated_actions.selectExpr(
        "*", "explode(array(NULL, actor_id)) AS viewer"
    ).selectExpr("*", _EXPLODE_TOPICS_EXPR)

    ordering = Ordering(["episode_id", "viewer", "topic"], ["step_index"])
    return aggregate(
        ordering.look_back(
            exploded_actions, exploded_events, latest=["newest"], totals=["known"]
        ),
        [*ACTION_KEY, "actor_id"],
        known_public="coalesce(sum(known) FILTER (WHERE topic IS NULL AND viewer IS NULL), 0)",
        known_private="coalesce(sum(known) FILTER (WHERE topic IS NULL AND viewer IS NOT NULL), 0)",
        last_batch_index="max(newest).batch_index",
        last_entry_index="max(newest).entry_index",
        target_known_team="(max(newest) FILTER (WHERE topic IS NOT NULL)).team",
    )
