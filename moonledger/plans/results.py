"""Result type for publishing jobs, and the runner for their quality gates and writes."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from moonledger.session import run_concurrently

QualityGate = Callable[[], dict[str, int]]
WriteJob = Callable[[], dict[str, DataFrame]]


@dataclass
class PublishResult:
    """The tables a job wrote, read back from storage, and the failure count for each violated expectation."""

    tables: dict[str, DataFrame] = field(default_factory=dict)
    failures: dict[str, int] = field(default_factory=dict)


def publish_gated(
    spark: SparkSession,
    gates: Sequence[QualityGate],
    writes: Sequence[WriteJob],
    strict: bool,
) -> PublishResult:
    """Run quality gates and write jobs, collecting the failure counts and the written tables.

    In strict mode a gate may raise, so writes start only after all gates have passed. Otherwise gates only report
    failures and run concurrently with the writes.
    """
    if strict:
        results = run_concurrently(spark, gates) + run_concurrently(spark, writes)
    else:
        results = run_concurrently(spark, [*gates, *writes])
    return PublishResult(
        tables={
            name: df for tables in results[len(gates) :] for name, df in tables.items()
        },
        failures={
            rule: count
            for failures in results[: len(gates)]
            for rule, count in failures.items()
        },
    )
