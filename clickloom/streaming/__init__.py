"""Structured Streaming consumers that incrementally update tables as export files arrive.

Rows can reach the tracker weeks late and device clocks can run ahead, so an event-time watermark would drop data.
Consumers therefore store their state in tables rather than in executor memory. Each micro-batch reads only the
affected partitions and writes only the affected keys.
"""

from clickloom.streaming.consumer import Consumer
from clickloom.streaming.events import (
    AbandonmentAlerts,
    ActiveUsers,
    EventIngest,
    FunnelHourly,
    FunnelProgress,
)
from clickloom.streaming.identity import IdentityMap
from clickloom.streaming.sessions import (
    ClosedSessions,
    CurrentSessions,
    EventPageviews,
    SessionsFactRefresh,
)

# Consumer classes, keyed by output table name.
CONSUMERS: dict[str, type[Consumer]] = {
    consumer_cls.name: consumer_cls
    for consumer_cls in (
        AbandonmentAlerts,
        ActiveUsers,
        ClosedSessions,
        CurrentSessions,
        EventIngest,
        EventPageviews,
        FunnelHourly,
        FunnelProgress,
        IdentityMap,
        SessionsFactRefresh,
    )
}
