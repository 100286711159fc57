"""Column-expression helpers shared by the operators.

Every helper returns a Spark ``Column`` built from built-in functions, so the
expressions stay inside whole-stage code generation; none of them is a UDF.
"""

from quayside.functions.geo import (
    EARTH_RADIUS_NM,
    haversine_nm,
    with_lon_lat,
    wkb_point_usable,
)
from quayside.functions.ids import clean_code, clean_imo, imo_is_valid, mmsi_is_real
from quayside.functions.numeric import round_half_up, to_cents

__all__ = [
    "EARTH_RADIUS_NM",
    "clean_code",
    "clean_imo",
    "haversine_nm",
    "imo_is_valid",
    "mmsi_is_real",
    "round_half_up",
    "to_cents",
    "with_lon_lat",
    "wkb_point_usable",
]
