"""Detect rush periods per kitchen station from a stream of tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.measures import total
from tillhouse.operators.grouping import aggregate
from tillhouse.operators.intervals import sessionize
from tillhouse.streaming.job import StreamingJob
from tillhouse.warehouse.schema import TIMESTAMP_NTZ, Column, Table

SESSION_GAP = "15 minutes"
_STATION_KEY = ["location_id", "station_name"]


class KitchenRushes(StreamingJob):
    """Find sessions of two or more tickets with at most 15 minutes between consecutive tickets.

    Native session windows need a watermark to close, but a late ticket can merge two old sessions.
    The stream therefore only counts tickets in 15-minute tumbling windows. Tickets in the same
    window always share a session, so these small, stable aggregates are sessionized on read.
    """

    READS = ("kitchen_event_id", *_STATION_KEY, "fired_at")
    SLOTS = Table(
        "ticket_slots",
        (
            Column("location_id"),
            Column("station_name"),
            Column("slot_start", TIMESTAMP_NTZ),
            Column("first_fired", TIMESTAMP_NTZ),
            Column("last_fired", TIMESTAMP_NTZ),
            Column("tickets", "bigint"),
        ),
        key_size=3,
        dated_by="slot_start",
    )

    def start(self, tickets: DataFrame) -> StreamingQuery:
        """Start the streaming query over typed ticket rows, dropping duplicate tickets."""
        window_counts = aggregate(
            tickets.select(*self.READS).dropna().dropDuplicates(),
            [*_STATION_KEY, f"window(fired_at, '{SESSION_GAP}')"],
            first_fired="min(fired_at)",
            last_fired="max(fired_at)",
            tickets="count(*)",
        )
        return self._keep_stored(
            window_counts.selectExpr("*", "window.start AS slot_start"), self.SLOTS
        )

    def result(self) -> DataFrame:
        """Return all rush sessions so far, including those still open."""
        window_counts = self._snapshot(self.SLOTS).read()
        sessions = aggregate(
            sessionize(
                window_counts,
                _STATION_KEY,
                "first_fired",
                "last_fired",
                f"INTERVAL {SESSION_GAP}",
            ),
            [*_STATION_KEY, "run"],
            first_fired="min(first_fired)",
            last_fired="max(last_fired)",
            tickets=total("tickets"),
        )
        return sessions.filter("tickets > 1").drop("run")
