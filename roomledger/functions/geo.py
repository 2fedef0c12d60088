"""Great-circle distance between coordinates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Earth radius in miles used by the distance formula, and miles per kilometre factor.
EARTH_RADIUS_MILES = 3961.0
KM_PER_MILE = 1.60934


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_distance(lat1, lon1, lat2, lon2, unit: str = "mi") -> Column:
    """Haversine distance between two points given in degrees.

    ``unit`` is ``"mi"`` or ``"km"``; anything else is an error.
    """
    if unit not in ("mi", "km"):
        raise ValueError(f"unit must be 'mi' or 'km', not {unit!r}")
    phi1, phi2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = F.radians(_col(lat2) - _col(lat1))
    dlam = F.radians(_col(lon2) - _col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlam / 2), 2)
    miles = 2 * F.lit(EARTH_RADIUS_MILES) * F.asin(F.sqrt(a))
    return miles * F.lit(KM_PER_MILE) if unit == "km" else miles
