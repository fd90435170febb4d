"""AIS-specific SQL expressions for vessel types, speed checks and visit ids."""

from moorline.rules import Rules

# Inclusive range of AIS ship type codes for each vessel group.
VESSEL_GROUPS = {"cargo": (70, 79), "tanker": (80, 89)}

# Crew-reported AIS navigational statuses for a stopped vessel: at anchor (1) and moored (5).
STOPPED_STATUSES = (1, 5)

# Default value sent by transponders with no IMO number configured.
PLACEHOLDER_IMO = "IMO0000000"


def vessel_group(type_code: str) -> str:
    """Map a ship type code to ``cargo`` or ``tanker``, or to null for any other type."""
    branches = " ".join(
        f"WHEN {type_code} BETWEEN {low} AND {high} THEN '{group}'"
        for group, (low, high) in VESSEL_GROUPS.items()
    )
    return f"(CASE {branches} END)"


def is_at_rest(rules: Rules, speed: str = "sog_knots") -> str:
    """Check whether the reported speed is below the at-rest threshold; false if it is null."""
    return f"({speed} IS NOT NULL AND {speed} < {rules.rest_knots})"


def is_jump(rules: Rules, implied_speed: str = "knots_from_prev") -> str:
    """Check whether the implied speed exceeds the plausible maximum; false if it is null."""
    return (
        f"({implied_speed} IS NOT NULL AND {implied_speed} > {rules.max_implied_knots})"
    )


def plausible_speed(rules: Rules, speed: str = "sog_knots") -> str:
    """Return the reported speed if it is within the valid range, otherwise null."""
    return f"IF({speed} BETWEEN 0 AND {rules.max_reported_knots}, {speed}, NULL)"


def visit_id(
    mmsi: str = "mmsi", port_code: str = "port_code", entry: str = "entered_at"
) -> str:
    """Build a surrogate key that is stable across rebuilds: the MD5 of ``mmsi|port|entry``."""
    return f"md5(concat_ws('|', CAST({mmsi} AS STRING), {port_code}, CAST({entry} AS STRING)))"
