"""Distances, speeds and bearings on a spherical Earth. Coordinates are in degrees."""

from moorline.functions.times import micros_to_hours

EARTH_RADIUS_KM = 6371.0
KM_PER_NAUTICAL_MILE = 1.852


def haversine_km(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Return the great-circle distance between two points, or null if any coordinate is null."""

    def haversine(start: str, end: str) -> str:
        return f"pow(sin(radians(({end}) - ({start})) / 2), 2)"

    cos_lat_product = f"cos(radians({lat1})) * cos(radians({lat2}))"
    hav_angle = f"{haversine(lat1, lat2)} + {cos_lat_product} * {haversine(lon1, lon2)}"
    # Rounding error can push the haversine just above 1 for antipodal points, so clamp it. least()
    # ignores nulls and NaN, so add zero times the coordinates to propagate them.
    null_propagation = f"0 * (({lat1}) + ({lon1}) + ({lat2}) + ({lon2}))"
    return f"({2 * EARTH_RADIUS_KM}D * asin(sqrt(least({hav_angle}, 1))) + {null_propagation})"


def distance_from_km(point: str) -> str:
    """Return the distance from the ``point`` struct to the row's ``lat`` and ``lon``."""
    return haversine_km(f"{point}.lat", f"{point}.lon", "lat", "lon")


def knots(distance_km: str, elapsed_micros: str) -> str:
    """Compute speed in knots from distance and elapsed time; null if the elapsed time is zero."""
    return f"try_divide(({distance_km}) / {KM_PER_NAUTICAL_MILE}D, {micros_to_hours(elapsed_micros)})"


def wrap_degrees(angle: str) -> str:
    """Normalise an angle to [-180, 180]. It must be less than 360 degrees outside that range."""
    return (
        f"(CASE WHEN ({angle}) > 180 THEN ({angle}) - 360 "
        f"WHEN ({angle}) < -180 THEN ({angle}) + 360 ELSE ({angle}) END)"
    )


def bearing_deg(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Return the initial bearing from point 1 to point 2, clockwise from north, in [-180, 180]."""
    delta_lon = f"radians(({lon2}) - ({lon1}))"
    east = f"sin({delta_lon}) * cos(radians({lat2}))"
    north = (
        f"cos(radians({lat1})) * sin(radians({lat2})) "
        f"- sin(radians({lat1})) * cos(radians({lat2})) * cos({delta_lon})"
    )
    return f"degrees(atan2({east}, {north}))"


def cartesian_km(lat: str = "lat", lon: str = "lon") -> tuple[str, str, str]:
    """Convert a point to Earth-centred Cartesian coordinates (x, y, z) in kilometres."""
    xy_radius = f"{EARTH_RADIUS_KM}D * cos(radians({lat}))"
    return (
        f"({xy_radius} * cos(radians({lon})))",
        f"({xy_radius} * sin(radians({lon})))",
        f"({EARTH_RADIUS_KM}D * sin(radians({lat})))",
    )


def is_valid_coordinate(lat: str = "lat", lon: str = "lon") -> str:
    """Check whether coordinates are within their inclusive bounds; null if they are missing."""
    return f"({lat} BETWEEN -90 AND 90 AND {lon} BETWEEN -180 AND 180)"
