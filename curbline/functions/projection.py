"""Conversion of projected map coordinates to longitude and latitude.

The formulas are from J. P. Snyder, "Map Projections: A Working Manual" (USGS Professional
Paper 1395, 1987), chapter 15. No datum shift is applied.
"""

import math
from dataclasses import dataclass
from typing import Protocol

from curbline.functions.geometry import map_vertices, vertex
from curbline.functions.sql import double


class Projection(Protocol):
    """The coordinate reference system in which geometries are stored."""

    def to_degrees(self, geometry: str) -> str:
        """Convert the geometry to longitude (``x``) and latitude (``y``)."""


@dataclass(frozen=True)
class Geographic:
    """The identity projection, for coordinates that are already longitude and latitude."""

    def to_degrees(self, geometry: str) -> str:
        """Return the geometry unchanged."""
        return geometry


@dataclass(frozen=True)
class LambertConformalConic:
    """The ellipsoidal Lambert conformal conic projection. Angles are in degrees.

    Stored coordinates and the false origin are in units of ``metres_per_unit``, so state plane
    grids in feet are also supported.
    """

    semi_major_axis: float = 6378206.4
    eccentricity_squared: float = 0.00676866
    standard_parallels: tuple[float, float] = (33.0, 45.0)
    origin_latitude: float = 23.0
    central_meridian: float = -96.0
    false_easting: float = 0.0
    false_northing: float = 0.0
    metres_per_unit: float = 1.0

    def to_degrees(self, geometry: str) -> str:
        """Convert to degrees. Null parts stay null; one null coordinate makes both null."""
        cone_constant, scale = self._cone()
        sign = math.copysign(1, cone_constant)
        apex_y = self.false_northing + scale * math.exp(
            -cone_constant * self._isometric(self.origin_latitude)
        )
        east = f"{double(sign)} * (v.x - {double(self.false_easting)})"
        south = f"{double(sign)} * ({double(apex_y)} - v.y)"

        bearing = f"degrees(atan2({east}, {south}))"
        longitude = (
            f"{bearing} / {double(cone_constant)} + {double(self.central_meridian)}"
        )
        isometric_lat = f"ln(hypot({east}, {south}) / {double(abs(scale))}) / {double(-cone_constant)}"
        pole_lat = f"if({east} = 0 AND {south} = 0, {double(sign * math.pi / 2)}, NULL)"
        conformal_lat = f"coalesce(atan(sinh({isometric_lat})), {pole_lat})"
        series = " + ".join(
            f"{double(coefficient)} * sin({2 * order} * v.y)"
            for order, coefficient in enumerate(self._latitude_series(), start=1)
        )
        steps = vertex(longitude, conformal_lat), vertex(
            "v.x", f"degrees(v.y + {series})"
        )
        return map_vertices(
            geometry, *(f"if(v IS NULL, NULL, {step})" for step in steps)
        )

    def _isometric(self, latitude: float) -> float:
        """Return the isometric latitude, in which the cone's radii decay exponentially."""
        e = math.sqrt(self.eccentricity_squared)
        sin_lat = math.sin(math.radians(latitude))
        return math.atanh(sin_lat) - e * math.atanh(e * sin_lat)

    def _parallel_radius(self, latitude: float) -> float:
        """Return the radius of a parallel on the ellipsoid, in stored units."""
        lat_radians = math.radians(latitude)
        curvature = math.sqrt(
            1 - self.eccentricity_squared * math.sin(lat_radians) ** 2
        )
        return (
            self.semi_major_axis
            / self.metres_per_unit
            * math.cos(lat_radians)
            / curvature
        )

    def _cone(self) -> tuple[float, float]:
        """Return the cone constant and the projected radius of the equator."""
        lat1, lat2 = self.standard_parallels
        if lat1 == lat2:
            cone_constant = math.sin(math.radians(lat1))
        else:
            log_radius_ratio = math.log(
                self._parallel_radius(lat1) / self._parallel_radius(lat2)
            )
            cone_constant = log_radius_ratio / (
                self._isometric(lat2) - self._isometric(lat1)
            )
        return (
            cone_constant,
            self._parallel_radius(lat1)
            * math.exp(cone_constant * self._isometric(lat1))
            / cone_constant,
        )

    def _latitude_series(self) -> tuple[float, ...]:
        """Return the sine series coefficients for conformal to geodetic latitude (equation 3-5)."""
        e2 = self.eccentricity_squared
        return (
            e2 / 2 + 5 * e2**2 / 24 + e2**3 / 12 + 13 * e2**4 / 360,
            7 * e2**2 / 48 + 29 * e2**3 / 240 + 811 * e2**4 / 11520,
            7 * e2**3 / 120 + 81 * e2**4 / 1120,
            4279 * e2**4 / 161280,
        )
