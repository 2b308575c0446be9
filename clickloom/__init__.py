"""Sessions, funnels and attribution for clickstream data, on Apache Spark."""

from clickloom.config import (
    DEFAULT_RULES,
    SIGNUP_FUNNEL,
    Funnel,
    FunnelStep,
    SessionMode,
    SessionRules,
)
from clickloom.operators.attribution import attribute_events
from clickloom.operators.sessionize import generate_sessions, sessionize
from clickloom.plans.runs import run_staging
from clickloom.sources import Exports
from clickloom.storage import Warehouse

__all__ = [
    "DEFAULT_RULES",
    "SIGNUP_FUNNEL",
    "Exports",
    "Funnel",
    "FunnelStep",
    "SessionMode",
    "SessionRules",
    "Warehouse",
    "attribute_events",
    "generate_sessions",
    "run_staging",
    "sessionize",
]
