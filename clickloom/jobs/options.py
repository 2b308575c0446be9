"""Site- and run-specific job configuration."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import SparkSession

from clickloom.config import DEFAULT_RULES, SIGNUP_FUNNEL, Funnel, SessionRules
from clickloom.storage import Warehouse


@dataclass(frozen=True)
class Options:
    """Settings for the built-in jobs. No job reads the system clock, so runs are reproducible.

    Attributes:
        output_dir: Warehouse directory. If unset, each job uses a new one under ``spark.checkpoint.dir``.
        environment: ``prod`` or ``production`` writes to the ``staging`` namespace, any other value to ``default``.
        pivot_funnel: Funnel in the ``funnel_steps`` table whose positions ``session_pivot_discovered`` counts.
        sources_funnel: Funnel in ``funnel_steps`` for ``events_fact_funnel_sources``; only its events keep a source.
        funnel_change: Old and new funnels in ``funnel_steps``, used when relabelling the stored tables.
        first_migrations: The migration backfill treats identify calls loaded before this time as already applied.
        first_load: Initial load cutoff. Refresh jobs treat rows loaded before it as stored, and the rest as new.
        checked_at: Reference time for freshness checks.
        trained_before: Train/test cutoff. Session and action models train on earlier data and are tested on the rest.
        returns_from: Start of the prediction window for returning users, at midnight.
    """

    output_dir: str | None = None
    environment: str = "dev"
    funnel: Funnel = SIGNUP_FUNNEL
    rules: SessionRules = DEFAULT_RULES
    pivot_funnel: str = "signup"
    sources_funnel: str = "deposit"
    funnel_change: tuple[str, str] = ("signup", "slip")
    first_migrations: datetime = datetime(2024, 2, 1)
    first_load: datetime = datetime(2024, 3, 25)
    checked_at: datetime = datetime(2024, 4, 1, 12)
    trained_before: datetime = datetime(2024, 3, 1)
    returns_from: datetime = datetime(2024, 3, 4)

    @classmethod
    def from_toml(cls, text: str) -> Options:
        """Parse options from TOML text. Keys match the attribute names; inactivity timeouts are in minutes."""
        config = tomllib.loads(text)
        try:
            if (funnel := config.get("funnel")) is not None:
                config["funnel"] = Funnel.from_records(
                    funnel.pop("steps", ()), **funnel
                )
            if (rules := config.get("rules")) is not None:
                minute_keys = [key for key in rules if key.endswith("_minutes")]
                gaps = {
                    key.removesuffix("_minutes"): timedelta(minutes=rules.pop(key))
                    for key in minute_keys
                }
                config["rules"] = SessionRules(**rules, **gaps)
            return cls(**config)
        except TypeError as exc:
            raise ValueError(f"invalid settings: {exc}") from exc

    def warehouse(self, spark: SparkSession) -> Warehouse:
        return Warehouse.open(spark, self.output_dir, self.environment)


DEFAULTS = Options()
