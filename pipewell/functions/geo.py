"""Distance calculations on a spherical Earth.

Points are represented as unit vectors to avoid discontinuities at the poles and the antimeridian.
"""

import math
from collections.abc import Sequence

from pipewell.functions.sql import literal

EARTH_RADIUS_KM = 6371.0088


def is_valid_coordinate(lat: str, lon: str) -> str:
    """Check whether latitude and longitude are in range. Never returns null."""
    return f"coalesce(abs({lat}) <= 90 AND abs({lon}) <= 180, false)"


def unit_vector(lat: str, lon: str) -> tuple[str, str, str]:
    """Convert latitude and longitude in degrees to an (x, y, z) unit vector."""
    cos_lat = f"cos(radians({lat}))"
    return (
        f"{cos_lat} * cos(radians({lon}))",
        f"{cos_lat} * sin(radians({lon}))",
        f"sin(radians({lat}))",
    )


def squared_length(vector: Sequence[str]) -> str:
    """Return the squared length of a vector."""
    return (
        "(" + " + ".join(f"({component}) * ({component})" for component in vector) + ")"
    )


def squared_chord(vector_a: Sequence[str], vector_b: Sequence[str]) -> str:
    """Return the squared Euclidean distance between two vectors."""
    return squared_length([f"{a} - {b}" for a, b in zip(vector_a, vector_b)])


def great_circle_km(vector_a: Sequence[str], vector_b: Sequence[str]) -> str:
    """Return the great-circle distance between unit vectors. Exactly 0 if they are equal, and accurate at any range."""
    squared_sum_norm = squared_length(
        [f"{a} + {b}" for a, b in zip(vector_a, vector_b)]
    )
    return f"({literal(2 * EARTH_RADIUS_KM)} * atan2(sqrt({squared_chord(vector_a, vector_b)}), sqrt({squared_sum_norm})))"


def km_to_chord_length(distance_km: float) -> float:
    """Convert a great-circle distance to a chord length on the unit sphere."""
    return 2 * math.sin(min(distance_km / EARTH_RADIUS_KM, math.pi) / 2)


def grid_index(degrees: str, cell_deg: float) -> str:
    """Return a coordinate's grid row or column index. Boundary values fall in the cell to the north or east.

    Uses decimal division because 0.3 / 0.1 is slightly less than 3 in floating point.
    """
    return f"int(floor(CAST({degrees} AS decimal(12,9)) / CAST({literal(cell_deg)} AS decimal(9,6))))"
