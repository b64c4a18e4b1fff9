"""Coordinate and distance expressions on a sphere with the Earth's mean radius."""

from __future__ import annotations

EARTH_RADIUS_M = 6_371_008.8
# Greater than half the Earth's circumference.
DISTANCE_UPPER_BOUND_M = 21_000_000


def located(lon: str = "lon", lat: str = "lat") -> str:
    """Check that coordinates are valid. NaN and out-of-range values give false; nulls give null."""
    return f"({lon} >= -180 AND {lon} <= 180 AND {lat} >= -90 AND {lat} <= 90)"


def distance_m(lon_a: str, lat_a: str, lon_b: str, lat_b: str) -> str:
    """Return the great-circle distance, rounded half up to whole metres."""
    haversine = (
        f"pow(sin(radians({lat_b} - {lat_a}) / 2), 2) + cos(radians({lat_a}))"
        f" * cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2)"
    )
    return f"floor({2 * EARTH_RADIUS_M}D * nanvl(asin(sqrt({haversine})), pi() / 2) + 0.5D)"


def to_cartesian(lon: str = "lon", lat: str = "lat") -> list[str]:
    """Return Earth-centred x, y and z in metres, continuous at the poles and the antimeridian."""
    return [
        f"{EARTH_RADIUS_M}D * cos(radians({lat})) * cos(radians({lon}))",
        f"{EARTH_RADIUS_M}D * cos(radians({lat})) * sin(radians({lon}))",
        f"{EARTH_RADIUS_M}D * sin(radians({lat}))",
    ]


def arc_degrees(metres: str) -> str:
    """Convert a distance in metres to degrees of latitude."""
    return f"degrees(({metres}) / {EARTH_RADIUS_M}D)"


def longitude_half_width(lat: str, radius_deg: str) -> str:
    """Return half the longitude span, in degrees, of a circle of angular radius ``radius_deg``."""
    return (
        f"if(abs({lat}) + {radius_deg} >= 90, 180D,"
        f" degrees(asin(least(1D, sin(radians({radius_deg})) / cos(radians({lat}))))))"
    )
