"""Runtime settings for the publishing jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from moonledger.game import AUDIT_KEYS, RULE_KEYS

MIN_GAMES = 20


@dataclass(frozen=True)
class Settings:
    """Options that control how an update processes its input.

    Attributes:
        min_games: Minimum number of games for a model, pair or lineup to be eligible for ranking.
        strict: Fail on a rejected file or a violated expectation instead of quarantining the data and continuing.
        rule_keys: Configuration keys included in the cohort fingerprint.
        audit_keys: Payload keys that are removed from stored events.
    """

    min_games: int = MIN_GAMES
    strict: bool = False
    rule_keys: tuple[str, ...] = RULE_KEYS
    audit_keys: tuple[str, ...] = AUDIT_KEYS

    def __post_init__(self) -> None:
        if self.min_games < 1:
            raise ValueError(f"min_games must be at least 1, got {self.min_games}")

    @classmethod
    def from_session(cls, spark: SparkSession) -> Settings:
        """Read ``spark.moonledger.<attribute>`` from the session config, using the defaults for unset keys."""
        parsers = {
            "min_games": int,
            "strict": _parse_bool,
            "rule_keys": _parse_names,
            "audit_keys": _parse_names,
        }
        raw_values = {
            name: spark.conf.get(f"spark.moonledger.{name}", None) for name in parsers
        }
        return cls(
            **{
                name: parsers[name](value)
                for name, value in raw_values.items()
                if value is not None
            }
        )


def _parse_bool(value: str) -> bool:
    if value.lower() not in ("true", "false"):
        raise ValueError(f"expected true or false, got {value!r}")
    return value.lower() == "true"


def _parse_names(value: str) -> tuple[str, ...]:
    return tuple(name.strip() for name in value.split(","))


DEFAULTS = Settings()
