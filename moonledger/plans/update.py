"""The full update pipeline: landing files to bronze, bronze to silver, silver to gold."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from moonledger.functions.expressions import literal
from moonledger.operators.rows import aggregate, union_by_name
from moonledger.plans.gold_refresh import GOLD_TABLES, refresh_gold
from moonledger.plans.results import PublishResult
from moonledger.plans.silver_refresh import SILVER_TABLES, refresh_silver
from moonledger.settings import DEFAULTS, Settings
from moonledger.sources.lakehouse import Lakehouse
from moonledger.sources.storage import Folder
from moonledger.streaming.ingest import BronzeTable

_ELIGIBLE = "eligible_for_ranking"


def run_update(
    source: str,
    lakehouse: Lakehouse,
    settings: Settings = DEFAULTS,
    full_refresh: bool = False,
    subfolders: Sequence[str] = (),
) -> dict[str, PublishResult]:
    """Ingest new files from a landing folder, rebuild silver and gold, and return the result for each layer.

    A layer is skipped if the last update succeeded and built it from the same input with the same settings.
    Tables are replaced independently, so a failed update can leave the layers inconsistent. The error is re-raised,
    and :func:`last_update_state` reports the failure to downstream readers. A rerun resumes where ingestion stopped.

    Args:
        source: The landing folder.
        lakehouse: The destination lakehouse.
        settings: Minimum games, strict mode and key lists.
        full_refresh: Reset the ingestion state and reprocess every file still in the landing folder.
        subfolders: Restrict file discovery to these subfolders of the landing folder.
    """
    journal = _journal_folder(lakehouse)
    last_run = len(journal.glob("*.started"))
    run_id = f"{last_run + 1:08d}"
    success_marker = f"{last_run:08d}.succeeded"
    build_state = _BuildState(
        lakehouse,
        journal.read_note(success_marker) if journal.holds(success_marker) else "",
    )
    journal.note(f"{run_id}.started")
    try:
        bronze = BronzeTable(lakehouse)
        bronze.update(source, settings, full_refresh, subfolders=subfolders)
        bundles = bronze.bundles()
        silver = build_state.unless_current(
            "silver",
            SILVER_TABLES,
            [bronze.state(), settings.strict],
            partial(refresh_silver, bundles, lakehouse, settings),
        )
        gold = build_state.unless_current(
            "gold",
            GOLD_TABLES,
            [
                build_state.records["silver"]["versions"],
                settings.strict,
                settings.min_games,
                *settings.rule_keys,
            ],
            partial(refresh_gold, lakehouse.schema("silver"), lakehouse, settings),
        )
    except Exception as exc:
        journal.note(f"{run_id}.failed", str(exc))
        raise
    journal.note(f"{run_id}.succeeded", json.dumps(build_state.records))
    return {
        "bronze": PublishResult({"bundles": bundles}),
        "silver": silver,
        "gold": gold,
    }


class _BuildState:
    """The inputs, output table versions and expectation failures from each layer's last build."""

    def __init__(self, lakehouse: Lakehouse, state_json: str) -> None:
        self._lakehouse = lakehouse
        self.records: dict[str, dict] = json.loads(state_json or "{}")

    def unless_current(
        self,
        layer: str,
        tables: Iterable[str],
        inputs: list,
        build: Callable[[], PublishResult],
    ) -> PublishResult:
        """Build a layer, unless both its inputs and its table versions are unchanged since the last build."""
        record = self.records.get(layer)
        if (
            record
            and record["inputs"] == inputs
            and record["versions"] == self._versions(layer, tables)
        ):
            self._lakehouse.attach(layer)
            return PublishResult(
                {name: self._lakehouse.read(layer, name) for name in tables},
                record["failures"],
            )
        result = build()
        self.records[layer] = {
            "inputs": inputs,
            "versions": self._versions(layer, tables),
            "failures": result.failures,
        }
        return result

    def _versions(self, layer: str, tables: Iterable[str]) -> list[str]:
        return [
            self._lakehouse.location(layer, name)
            for name in tables
            if self._lakehouse.has(layer, name)
        ]


def last_update_state(lakehouse: Lakehouse) -> str | None:
    """Return ``succeeded``, ``failed`` or ``unfinished`` (running or killed), or None if no update has started."""
    entries = _journal_folder(lakehouse).glob("[0-9]*.*")
    if not entries:
        return None
    run_id = entries[-1].partition(".")[0]
    return next(
        (state for state in ("succeeded", "failed") if f"{run_id}.{state}" in entries),
        "unfinished",
    )


def table_inventory(
    lakehouse: Lakehouse, layers: dict[str, PublishResult]
) -> DataFrame:
    """Return each published table's quality tag, row count and, where applicable, ranking-eligible row count."""
    return union_by_name(
        aggregate(
            df,
            [],
            layer=literal(layer),
            dataset=literal(name),
            quality=literal(lakehouse.quality(layer, name)),
            row_count="count(*)",
            eligible_rows=(
                f"count_if({_ELIGIBLE})" if _ELIGIBLE in df.columns else "bigint(NULL)"
            ),
        )
        for layer, result in layers.items()
        for name, df in result.tables.items()
    )


def _journal_folder(lakehouse: Lakehouse) -> Folder:
    return Folder(lakehouse.spark, f"{lakehouse.root}/updates")
