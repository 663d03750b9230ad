"""Validate, compact and profile legacy moderator wrappers stored before payload compaction was introduced."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moonledger import schemas
from moonledger.bronze.events import decode_event, build_event_columns
from moonledger.functions.compaction import compact_payload
from moonledger.functions.expressions import alias_expressions
from moonledger.functions.json_values import (
    as_map,
    exceeded_limit,
    json_type,
    parse_json_strict,
    cast_parsed_value,
)
from moonledger.game import AUDIT_KEYS
from moonledger.operators.expectations import Expectation
from moonledger.operators.rows import (
    aggregate,
    select_deduplicated,
    with_columns_no_pushdown,
)
from moonledger.session import limit_arrow_batches

DECODABLE = Expectation("decodable_event", "problem IS NULL")

_DECODE_ERROR_EXPR = f"""CASE
    WHEN json_str IS NULL THEN 'missing'
    WHEN parsed IS NULL THEN IF({exceeded_limit("json_str")} IS NULL, 'not_strict', 'limit')
    WHEN {cast_parsed_value("parsed", "struct<>")} IS NULL THEN 'not_object'
    WHEN {cast_parsed_value("parsed", "variant", ".event_name")} IS NULL THEN 'no_event_name'
END"""


def decode_wrappers(wrappers: DataFrame) -> DataFrame:
    """Add each wrapper's decoded ``event``, with an error code in ``problem`` if strict decoding fails."""
    parsed = wrappers.selectExpr("*", f"{parse_json_strict('json_str')} AS parsed")
    return with_columns_no_pushdown(parsed, {"problem": _DECODE_ERROR_EXPR}).selectExpr(
        "*", f"{decode_event('json_str')} AS event"
    )


def get_decode_errors(decoded: DataFrame) -> DataFrame:
    """Return the decode errors in decoded or migrated wrappers, deduplicated by event key."""
    return select_deduplicated(
        decoded.filter(DECODABLE.broken), schemas.EVENT_KEY, "data_type", "problem"
    )


def migrate_wrappers(
    wrappers: DataFrame, audit_keys: Sequence[str] = AUDIT_KEYS
) -> DataFrame:
    """Convert every wrapper to the compact event schema, adding ``problem`` and pre-compaction metrics.

    Rows are not deduplicated here, because that is cheaper once the prompts have been removed.
    """
    limit_arrow_batches(wrappers.sparkSession)
    trimmed = decode_wrappers(wrappers).selectExpr(
        *schemas.EVENT_KEY,
        *alias_expressions(build_event_columns("event", "data_type", audit_keys)),
        "problem",
        "octet_length(json_str) AS stored_bytes",
        "event.description <> '' AS was_described",
    )
    return trimmed.withColumn("data_json", compact_payload("data_json", audit_keys))


def get_compacted_events(migrated: DataFrame) -> DataFrame:
    """Return the distinct, successfully decoded events from migrated wrappers."""
    return migrated.filter(DECODABLE.holds).select(*schemas.EVENT).distinct()


def compaction_savings(
    wrappers: DataFrame, audit_keys: Sequence[str] = AUDIT_KEYS
) -> DataFrame:
    """Report text bytes before and after compaction, and the number of cleared descriptions, per event type."""
    sizes = select_deduplicated(
        migrate_wrappers(wrappers, audit_keys).filter(DECODABLE.holds),
        schemas.EVENT_KEY,
        "event_name",
        "data_type",
        "stored_bytes",
        "octet_length(data_json) + coalesce(octet_length(description), 0) AS kept_bytes",
        "was_described AND description IS NULL AS cleared",
    )
    return aggregate(
        sizes,
        ["event_name", "data_type"],
        events="count(*)",
        bytes_before="sum(stored_bytes)",
        bytes_after="sum(kept_bytes)",
        descriptions_cleared="count_if(cleared)",
        kept_share="sum(kept_bytes) / sum(stored_bytes)",
    )


def payload_field_census(wrappers: DataFrame) -> DataFrame:
    """Count occurrences of each top-level payload field by event type and JSON type."""
    decoded = decode_wrappers(wrappers).filter(DECODABLE.holds)
    field_type_expr = (
        f"struct(entry.key AS field, {json_type('entry.value')} AS json_type)"
    )
    payload_schemas = with_columns_no_pushdown(
        decoded,
        {
            "shape": f"transform(map_entries({as_map('event.data')}), entry -> {field_type_expr})"
        },
    )
    payload_schemas = select_deduplicated(
        payload_schemas.filter("shape IS NOT NULL"),
        schemas.EVENT_KEY,
        "event.event_name",
        "data_type",
        "shape",
    )

    # Each event is also counted under a null sentinel field, whose total per event type is the share denominator.
    group_keys = ["event_name", "data_type"]
    per_game = aggregate(
        payload_schemas, [*group_keys, "shape", "episode_id"], events="count(*)"
    )
    fields = per_game.selectExpr(
        *group_keys, "episode_id", "events", "inline(concat(shape, array(NULL)))"
    )
    field_counts = aggregate(
        fields,
        [*group_keys, "field", "json_type"],
        events="sum(events)",
        episodes="count(DISTINCT episode_id)",
    )
    share = F.col("events") / F.max("events").over(Window.partitionBy(*group_keys))
    return field_counts.withColumn("share", share).filter("field IS NOT NULL")
