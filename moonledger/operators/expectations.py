"""Named data quality rules, with helpers to flag, count or raise on failing rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moonledger.functions.expressions import literal, record


@dataclass(frozen=True)
class Expectation:
    """A SQL condition that must be true on every row where ``applies`` is true. A null result is a failure."""

    name: str
    holds: str
    applies: str = "true"

    @property
    def broken(self) -> str:
        """SQL predicate that is true when a row fails this rule. It never evaluates to null."""
        return f"(({self.applies}) IS TRUE AND ({self.holds}) IS NOT TRUE)"


class ExpectationError(ValueError):
    """Raised in strict mode; ``failures`` maps each failed rule to its number of failing rows."""

    def __init__(self, failures: Mapping[str, int]) -> None:
        self.failures = dict(failures)
        summary = ", ".join(
            f"{rule} ({count} failed)" for rule, count in sorted(self.failures.items())
        )
        super().__init__(f"Broken expectations: {summary}")


def failed_rules_expr(expectations: Sequence[Expectation]) -> str:
    """Build a SQL expression that lists the rules a row fails, in alphabetical order."""
    sorted_rules = sorted(expectations, key=lambda rule: rule.name)
    name_exprs = ", ".join(
        f"IF({rule.broken}, {literal(rule.name)}, '')" for rule in sorted_rules
    )
    return f"array_remove(array({name_exprs}), '')"


def expectations_from_failed_rules(
    column: str, expectations: Sequence[Expectation]
) -> list[Expectation]:
    """Return equivalent rules that check a column precomputed with :func:`failed_rules_expr`."""
    return [
        Expectation(rule.name, f"NOT array_contains({column}, {literal(rule.name)})")
        for rule in expectations
    ]


def count_failures(
    df: DataFrame, expectations: Sequence[Expectation]
) -> dict[str, int]:
    """Count failing rows per rule, omitting rules with no failures."""
    counts = df.agg(*_failure_counts(expectations)).first().asDict()
    return {rule: count for rule, count in counts.items() if count}


def enforce(df: DataFrame, expectations: Sequence[Expectation]) -> None:
    """Raise :class:`ExpectationError` if any row fails a rule."""
    if failures := count_failures(df, expectations):
        raise ExpectationError(failures)


def summarise(
    df: DataFrame, expectations: Sequence[Expectation], group_column: str
) -> DataFrame:
    """Return ``checked`` and ``failed`` row counts and the ``failed_groups`` count per rule, even for empty input."""
    checked_counts, rule_summaries = [], []
    for rule in expectations:
        checked_counts.append(
            F.expr(f"count_if({rule.applies}) AS {rule.name}_checked")
        )
        metrics = {
            "rule": literal(rule.name),
            "checked": f"coalesce(sum({rule.name}_checked), 0)",
            "failed": f"coalesce(sum({rule.name}), 0)",
            "failed_groups": f"count_if({rule.name} > 0)",
        }
        rule_summaries.append(record(metrics))
    group_counts = df.groupBy(group_column).agg(
        *checked_counts, *_failure_counts(expectations)
    )
    return group_counts.selectExpr(
        f"array({', '.join(rule_summaries)}) AS rules"
    ).selectExpr("inline(rules)")


def _failure_counts(expectations: Sequence[Expectation]) -> list[Column]:
    return [F.expr(f"count_if({rule.broken}) AS {rule.name}") for rule in expectations]
