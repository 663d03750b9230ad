"""Check the configured key lists against the data.

A misspelled rule key silently merges cohorts, and a misspelled audit key leaves its text in the stored events.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from moonledger.bronze.moderator_log import DECODABLE, decode_wrappers
from moonledger.functions.expressions import is_in
from moonledger.functions.json_values import find_nested_keys, cast_parsed_value
from moonledger.gold.validation import CONFIGURATION_EXPR
from moonledger.operators.rows import aggregate, select_deduplicated, union_by_name
from moonledger.schemas import EVENT_KEY
from moonledger.settings import DEFAULTS, Settings
from moonledger.sources.storage import truncate_lineage

_KEY_COLUMNS = ["key_kind", "key_name"]

log = logging.getLogger(__name__)


def compute_key_coverage(
    episodes: DataFrame, wrappers: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count ``records`` and ``episodes`` for each ``rule`` key, ``audit`` key and ``unlisted`` configuration key.

    Every configured key gets a row, and a warning is logged for each one that is ``never_seen``.
    """
    return rule_coverage(episodes, settings.rule_keys).union(
        compute_audit_key_coverage(wrappers, settings.audit_keys)
    )


def rule_coverage(episodes: DataFrame, rule_keys: Sequence[str]) -> DataFrame:
    """Compute coverage of the top-level game configuration keys. See :func:`compute_key_coverage`."""
    config_keys = select_deduplicated(
        episodes, ["episode_id"], f"explode(map_keys({CONFIGURATION_EXPR})) AS key_name"
    )
    classified_keys = config_keys.selectExpr(
        "*", f"IF({is_in('key_name', rule_keys)}, 'rule', 'unlisted') AS key_kind"
    )
    return _add_missing_keys(
        aggregate(
            classified_keys, _KEY_COLUMNS, records="count(*)", episodes="count(*)"
        ),
        "rule",
        rule_keys,
    )


def compute_audit_key_coverage(
    wrappers: DataFrame, audit_keys: Sequence[str]
) -> DataFrame:
    """Compute coverage of audit keys at any depth in an uncompacted log's payloads. See :func:`compute_key_coverage`."""
    nested_keys_expr = find_nested_keys(
        cast_parsed_value("parsed", "variant", ".data"), audit_keys
    )
    events = decode_wrappers(wrappers).filter(DECODABLE.holds)
    key_occurrences = select_deduplicated(
        events,
        EVENT_KEY,
        "'audit' AS key_kind",
        f"explode({nested_keys_expr}) AS key_name",
    )
    counts = aggregate(
        key_occurrences,
        _KEY_COLUMNS,
        records="count(*)",
        episodes="count(DISTINCT episode_id)",
    )
    return _add_missing_keys(counts, "audit", audit_keys)


def _add_missing_keys(
    counts: DataFrame, key_kind: str, keys: Sequence[str]
) -> DataFrame:
    expected_keys = counts.sparkSession.createDataFrame(
        pa.table({"key_name": pa.array(keys, pa.string())})
    )
    zero_counts = expected_keys.selectExpr(
        f"'{key_kind}' AS key_kind", "key_name", "0L AS records", "0L AS episodes"
    )
    agg_exprs = {
        "records": "sum(records)",
        "episodes": "sum(episodes)",
        "never_seen": "sum(records) = 0",
    }
    coverage = truncate_lineage(
        aggregate(union_by_name([counts, zero_counts]), _KEY_COLUMNS, **agg_exprs)
    )
    for key in sorted(row.key_name for row in coverage.filter("never_seen").collect()):
        log.warning(
            "The %s key %r never occurs in the data; check its spelling", key_kind, key
        )
    return coverage
