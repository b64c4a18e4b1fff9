"""Inverse map projections and datum shifts, as expressions over arrays of vertices.

The conic formulas follow Snyder, "Map Projections: A Working Manual" (1987). The latitude
series and the transverse Mercator follow Karney, "Transverse Mercator with an accuracy of a few
nanometers" (2011) and "On auxiliary latitudes" (2023), to fourth order in the third
flattening, which is accurate to well under a millimetre.

The expressions require the coordinate system columns and those defined in ``SYSTEM_CONSTANTS``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

WGS84_SEMI_MAJOR_M = 6_378_137.0
WGS84_FLATTENING = 1 / 298.257223563

# Row j holds the factors of n, n^2, n^3 and n^4 in the coefficient of sin(2j * latitude).
_SERIES = {
    "rectifying_from_geodetic": (
        (-3 / 2, 0, 9 / 16, 0),
        (0, 15 / 16, 0, -15 / 32),
        (0, 0, -35 / 48, 0),
        (0, 0, 0, 315 / 512),
    ),
    "conformal_from_rectifying": (
        (-1 / 2, 2 / 3, -37 / 96, 1 / 360),
        (0, -1 / 48, -1 / 15, 437 / 1440),
        (0, 0, -17 / 480, 37 / 840),
        (0, 0, 0, -4397 / 161280),
    ),
    "geodetic_from_conformal": (
        (2, -2 / 3, -2, 116 / 45),
        (0, 7 / 3, -8 / 5, -227 / 45),
        (0, 0, 56 / 15, -136 / 35),
        (0, 0, 0, 4279 / 630),
    ),
    "geodetic_from_authalic": (
        (4 / 3, 4 / 45, -16 / 35, -2582 / 14175),
        (0, 46 / 45, 152 / 945, -11966 / 14175),
        (0, 0, 3044 / 2835, 3802 / 14175),
        (0, 0, 0, 6059 / 4725),
    ),
}


def _coefficients(series: str) -> str:
    polynomials = (
        " + ".join(
            f"{factor!r}D * pow(n3, {power})"
            for power, factor in enumerate(row, 1)
            if factor
        )
        for row in _SERIES[series]
    )
    return f"array({', '.join(polynomials)})"


def _apply_series(value: str, series: str, term_template: str | None = None) -> str:
    """Add a trigonometric series to ``value``, filling the template's ``{k}`` with 2, 4, 6, 8."""
    term_template = term_template or f"sin({{k}} * {value})"
    terms = (f"{series}[{j}] * {term_template.format(k=2 * j + 2)}" for j in range(4))
    return f"({value} + {' + '.join(terms)})"


def _parallel_radius(phi: str) -> str:
    return f"cos({phi}) / sqrt(1 - pow(ecc * sin({phi}), 2))"


def _isometric_latitude(phi: str) -> str:
    return f"(asinh(tan({phi})) - ecc * atanh(ecc * sin({phi})))"


def _zone_area(phi: str) -> str:
    return (
        f"((1 - ecc * ecc) * (sin({phi}) / (1 - pow(ecc * sin({phi}), 2))"
        f" + atanh(ecc * sin({phi})) / ecc))"
    )


# Constants derived from a coordinate system's parameters. Each group depends on earlier ones.
# Null parameters are unused by that system and default to their neutral values.
SYSTEM_CONSTANTS: Sequence[Mapping[str, str]] = (
    {
        "n3": "1 / (2 * inverse_flattening - 1)",
        "ecc": "sqrt(2 * inverse_flattening - 1) / inverse_flattening",
        "lam0": "radians(coalesce(lon_0, 0))",
        "phi0": "radians(coalesce(lat_0, 0))",
        "phi1": "radians(coalesce(lat_1, lat_2, lat_0))",
        "phi2": "radians(coalesce(lat_2, lat_1, lat_0))",
        "map_radius_m": "semi_major_m * coalesce(scale_factor, 1)",
        "shift": "get(datum_shifts, 0)",
    },
    {
        **{series: _coefficients(series) for series in _SERIES},
        "m1": _parallel_radius("phi1"),
        "m2": _parallel_radius("phi2"),
        "q1": _zone_area("phi1"),
        "q_pole": _zone_area("pi() / 2"),
        "psi1": _isometric_latitude("phi1"),
        "meridian_scale": "(1 + pow(n3, 2) / 4 + pow(n3, 4) / 64) / (1 + n3)",
    },
    {
        "mu0": _apply_series("phi0", "rectifying_from_geodetic"),
        "cone": f"""CASE
            WHEN phi1 = phi2 THEN nullif(sin(phi1), 0)
            WHEN projection = 'albers' THEN (m1 * m1 - m2 * m2) / ({_zone_area("phi2")} - q1)
            ELSE ln(m1 / m2) / ({_isometric_latitude("phi2")} - psi1) END""",
    },
    {
        "rho0": f"""try_divide(if(projection = 'albers',
            sqrt(m1 * m1 + cone * (q1 - {_zone_area("phi0")})),
            m1 * exp(cone * (psi1 - {_isometric_latitude("phi0")}))), cone)""",
    },
)

# A step maps each vertex ``v`` to the fields that the next step reads.
_TO_UNIT_MAP = {
    "x": "(v.x * coalesce(unit_m, 1) - coalesce(false_east_m, 0)) / map_radius_m",
    "y": "(v.y * coalesce(unit_m, 1) - coalesce(false_north_m, 0)) / map_radius_m",
}
_TO_CONE = {
    "lam": "atan2(sign(cone) * v.x, sign(cone) * (rho0 - v.y)) / cone",
    "rho": "hypot(v.x, rho0 - v.y) * abs(cone)",
}


def _to_degrees(series: str | None) -> Mapping[str, str]:
    latitude = _apply_series("v.phi", series) if series else "v.phi"
    return {"lon": "degrees(lam0 + v.lam)", "lat": f"degrees({latitude})"}


_INVERSES = {
    "geographic": [{"lon": "v.x", "lat": "v.y"}],
    "web_mercator": [
        _TO_UNIT_MAP,
        {"lam": "v.x", "phi": "atan(sinh(v.y))"},
        _to_degrees(None),
    ],
    "transverse_mercator": [
        _TO_UNIT_MAP,
        {"xi": "v.y / meridian_scale + mu0", "eta": "v.x / meridian_scale"},
        {
            "xi": _apply_series(
                "v.xi",
                "conformal_from_rectifying",
                "sin({k} * v.xi) * cosh({k} * v.eta)",
            ),
            "eta": _apply_series(
                "v.eta",
                "conformal_from_rectifying",
                "cos({k} * v.xi) * sinh({k} * v.eta)",
            ),
        },
        {
            "lam": "atan2(sinh(v.eta), cos(v.xi))",
            "phi": "asin(sin(v.xi) / cosh(v.eta))",
        },
        _to_degrees("geodetic_from_conformal"),
    ],
    "albers": [
        _TO_UNIT_MAP,
        _TO_CONE,
        {
            "lam": "v.lam",
            "phi": "asin(greatest(-1, least(1, (q1 + (m1 * m1 - v.rho * v.rho) / cone) / q_pole)))",
        },
        _to_degrees("geodetic_from_authalic"),
    ],
    "lambert_conic": [
        _TO_UNIT_MAP,
        _TO_CONE,
        {
            "lam": "v.lam",
            "phi": "pi() / 2 - 2 * atan(exp(-psi1) * pow(v.rho / m1, 1 / cone))",
        },
        _to_degrees("geodetic_from_conformal"),
    ],
}


def _datum_shift() -> list[Mapping[str, str]]:
    """Build steps that translate ECEF coordinates at height 0, then apply Bowring's inverse."""
    a = WGS84_SEMI_MAJOR_M
    b = WGS84_SEMI_MAJOR_M * (1 - WGS84_FLATTENING)
    focal_dist_sq = a * a - b * b
    normal_radius = "semi_major_m / sqrt(1 - pow(ecc * sin(v.phi), 2))"
    return [
        {"lam": "radians(v.lon)", "phi": "radians(v.lat)"},
        {
            "x": f"{normal_radius} * cos(v.phi) * cos(v.lam) + shift.dx",
            "y": f"{normal_radius} * cos(v.phi) * sin(v.lam) + shift.dy",
            "z": f"{normal_radius} * (1 - ecc * ecc) * sin(v.phi) + shift.dz",
        },
        {
            "lam": "atan2(v.y, v.x)",
            "p": "hypot(v.x, v.y)",
            "z": "v.z",
            "beta": f"atan2(v.z * {a}D, hypot(v.x, v.y) * {b}D)",
        },
        {
            "lon": "degrees(v.lam)",
            "lat": f"degrees(atan2(v.z + {focal_dist_sq / b}D * pow(sin(v.beta), 3),"
            f" v.p - {focal_dist_sq / a}D * pow(cos(v.beta), 3)))",
        },
    ]


_WRAP_LONGITUDE = {
    "lon": "if(abs(v.lon) <= 180.000000001D, greatest(-180, least(180, v.lon)),"
    " pmod(v.lon + 180, 360) - 180)",
    "lat": "v.lat",
}


def _apply_transforms(vertices: str, steps: Sequence[Mapping[str, str]]) -> str:
    for step in steps:
        fields = ", ".join(f"'{name}', {value}" for name, value in step.items())
        vertices = f"transform({vertices}, v -> named_struct({fields}))"
    return vertices


def parts_to_wgs84(parts: str) -> str:
    """Reproject arrays of ``struct<x, y>`` in the row's CRS to WGS84 ``struct<lon, lat>``."""
    branches = " ".join(
        f"WHEN '{name}' THEN "
        + _apply_transforms(
            "part", steps if name == "geographic" else [*steps, _WRAP_LONGITUDE]
        )
        for name, steps in _INVERSES.items()
    )
    unsupported = "raise_error(concat('Unsupported projection: ', projection))"
    geographic = (
        f"transform({parts}, part -> CASE projection {branches} ELSE {unsupported} END)"
    )
    shifted = _apply_transforms("part", _datum_shift())
    return f"transform({geographic}, part -> if(shift IS NULL, part, {shifted}))"
