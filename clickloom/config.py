"""Configuration for sessionization rules and funnel definitions."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import timedelta
from enum import StrEnum
from typing import Any, NamedTuple

UNKNOWN_SOURCE = "unknown"


class SessionMode(StrEnum):
    """Whether sessions are generated from pageviews or taken from the tracker."""

    GENERATED = "generated"
    NATIVE = "native"


@dataclass(frozen=True)
class SessionRules:
    """Rules for sessionizing pageviews.

    A session ends when its user is inactive on one source for strictly longer than that source's timeout.

    Attributes:
        web_gap: The inactivity timeout for ``web_source``.
        other_gap: The inactivity timeout for all other sources, including a missing source.
        web_source: The exact name of the web source.
        first_pageview_starts_session: If false, only an inactivity gap starts a session, so each user's first
            visit on a source is excluded. This matches the legacy warehouse.
        id_includes_source: If false, session ids use the legacy warehouse format ``<user>_<index>`` and can
            collide across sources.
        attribute_to_look_forward: If true, an event up to one timeout after a session's last pageview
            is still attributed to that session.
    """

    web_gap: timedelta = timedelta(minutes=30)
    other_gap: timedelta = timedelta(minutes=5)
    web_source: str = "web"
    first_pageview_starts_session: bool = True
    id_includes_source: bool = True
    attribute_to_look_forward: bool = False

    def __post_init__(self) -> None:
        if min(self.web_gap, self.other_gap) <= timedelta(0):
            raise ValueError("gap limits must be positive")


@dataclass(frozen=True)
class FunnelStep:
    """A single event in a funnel. Positions are 1-based, and several events may share a position."""

    event_name: str
    position: int
    is_conversion: bool = False

    def __post_init__(self) -> None:
        if not isinstance(self.event_name, str) or not self.event_name:
            raise ValueError("every funnel step needs an event name")
        if type(self.position) is not int or self.position < 1:
            raise ValueError(
                f"funnel step {self.event_name!r} needs a position of 1 or more"
            )


@dataclass(frozen=True)
class Funnel:
    """A funnel definition: the steps to track and the prefix of their count columns."""

    steps: tuple[FunnelStep, ...]
    prefix: str = "step_"

    def __post_init__(self) -> None:
        if not self.steps:
            raise ValueError("a funnel needs at least one step")
        duplicates = [
            name for name, count in Counter(self.event_names).items() if count > 1
        ]
        if duplicates:
            raise ValueError(f"funnel events listed twice: {', '.join(duplicates)}")

    @classmethod
    def from_records(
        cls, records: Iterable[Mapping[str, Any]], prefix: str = "step_"
    ) -> Funnel:
        """Build a funnel from records with ``event_name``, ``funnel_position`` and ``is_conversion``."""
        steps = (
            FunnelStep(
                record.get("event_name"),
                record.get("funnel_position"),
                bool(record.get("is_conversion")),
            )
            for record in records
        )
        return cls(tuple(steps), prefix)

    @property
    def event_names(self) -> list[str]:
        return [step.event_name for step in self.steps]

    @property
    def conversion_names(self) -> list[str]:
        return [step.event_name for step in self.steps if step.is_conversion]

    @property
    def positions(self) -> list[int]:
        return sorted({step.position for step in self.steps if step.position > 0})

    @property
    def start_position(self) -> int:
        """The position marking intent beyond a view: the second non-conversion position, else the first position."""
        non_conversion_positions = sorted(
            {step.position for step in self.steps if not step.is_conversion}
        )
        return (
            non_conversion_positions[1]
            if len(non_conversion_positions) > 1
            else self.positions[0]
        )

    @property
    def columns(self) -> list[str]:
        """The count column names for all positions, in funnel order."""
        return [self.column(position) for position in self.positions]

    def column(self, position: int) -> str:
        """Return the name of the column that counts events at ``position``."""
        return f"{self.prefix}{position}"


class CatalogStep(NamedTuple):
    """A row in the funnel catalog."""

    event_name: str
    position: int
    is_conversion: bool


@dataclass(frozen=True)
class CatalogFunnel(Funnel):
    """A funnel loaded from the catalog. It may be empty; positions below 1 label events but have no count column."""

    steps: tuple[CatalogStep, ...]

    def __post_init__(self) -> None:
        if self.steps:
            super().__post_init__()


DEFAULT_RULES = SessionRules()

SIGNUP_FUNNEL = Funnel(
    (
        FunnelStep("view_offer", 1),
        FunnelStep("start_signup", 2),
        FunnelStep("submit_details", 3),
        FunnelStep("complete_signup", 4, is_conversion=True),
    )
)
