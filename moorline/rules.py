"""Thresholds for validating pings and detecting visits and port calls."""

from dataclasses import dataclass
from datetime import timedelta


@dataclass(frozen=True)
class Rules:
    """Business rules shared by all jobs.

    Attributes:
        min_vessel_type: Lowest AIS ship type that is tracked. Cargo ships start at 70.
        max_vessel_type: Highest AIS ship type that is tracked. Tankers end at 89.
        port_margin_km: Buffer around a port's circle within which reports are landed, so that
            approaches and departures are kept.
        max_reported_knots: Reported speeds above this are flagged as implausible, but kept.
        max_implied_knots: An implied speed above this between two pings is an impossible jump.
        max_daily_jumps: More impossible jumps than this in one day indicate a shared MMSI.
        rest_knots: A vessel reporting a speed below this is at rest.
        visit_gap: A gap longer than this between a vessel's pings in a port starts a new visit.
        min_call_rest: Minimum time at rest for a visit to qualify as a port call.
        outage_gap: A gap longer than this between a port's pings is a potential outage.
        max_days_late: Allowed lateness in days, from a report's date to its file date. Streams
            route later reports to a side table.
    """

    min_vessel_type: int = 70
    max_vessel_type: int = 89
    port_margin_km: float = 10.0
    max_reported_knots: float = 50.0
    max_implied_knots: float = 60.0
    max_daily_jumps: int = 4
    rest_knots: float = 0.5
    visit_gap: timedelta = timedelta(hours=6)
    min_call_rest: timedelta = timedelta(hours=1)
    outage_gap: timedelta = timedelta(hours=3)
    max_days_late: int = 2

    def __post_init__(self) -> None:
        if self.min_vessel_type > self.max_vessel_type:
            raise ValueError("min_vessel_type must not exceed max_vessel_type")
        if min(self.visit_gap, self.outage_gap) <= timedelta(0):
            raise ValueError("visit_gap and outage_gap must be positive")
        if min(self.port_margin_km, self.max_daily_jumps, self.max_days_late) < 0:
            raise ValueError(
                "port_margin_km, max_daily_jumps and max_days_late can't be negative"
            )


DEFAULT_RULES = Rules()
