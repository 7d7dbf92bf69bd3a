"""Sphere geometry of an event: centre distance and overlap."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _ok(*names: str) -> Column:
    cond = F.lit(True)
    for n in names:
        cond = cond & F.col(n).isNotNull() & ~F.isnan(n)
    return cond


def centre_distance() -> Column:
    """Euclidean distance between the two centres; NULL if a coordinate is NULL or NaN."""
    dx = F.col("p1x") - F.col("p2x")
    dy = F.col("p1y") - F.col("p2y")
    dz = F.col("p1z") - F.col("p2z")
    d = F.sqrt(dx * dx + dy * dy + dz * dz)
    return F.when(_ok("p1x", "p1y", "p1z", "p2x", "p2y", "p2z"), d)


def is_overlap() -> Column:
    """Whether the spheres overlap: distance strictly below the sum of radii.

    Touching spheres do not overlap.  NULL when any centre coordinate or
    radius is NULL or NaN.
    """
    return F.when(_ok("p1r", "p2r"), centre_distance() < F.col("p1r") + F.col("p2r"))


def _finite(*names: str) -> Column:
    # abs(x) < inf is false for NaN and both infinities, NULL for NULL.
    cond = F.lit(True)
    for n in names:
        cond = cond & (F.abs(F.col(n)) < F.lit(float("inf")))
    return cond


KINEMATIC_FIELDS = [
    "p1x", "p1y", "p1z", "p1vx", "p1vy", "p1vz", "p2x", "p2y", "p2z", "p2vx", "p2vy", "p2vz",
]


def contact_speeds() -> dict[str, Column]:
    """Relative velocity of the two spheres split along and across the line of centres.

    With n the unit vector from the first centre to the second and v = v1 - v2,
    ``normal_speed`` = v . n (positive while the spheres close in, negative while
    they separate), ``tangential_speed`` = |v - (v . n) n| and ``relative_speed``
    = |v|.  A head-on contact has tangential_speed near 0, a grazing one
    normal_speed near 0.  All three are NULL when a centre or velocity value is
    missing or not finite, or the centres coincide.
    """
    nx, ny, nz = (F.col(f"p2{a}") - F.col(f"p1{a}") for a in "xyz")
    vx, vy, vz = (F.col(f"p1v{a}") - F.col(f"p2v{a}") for a in "xyz")
    dist = F.sqrt(nx * nx + ny * ny + nz * nz)
    vn = (vx * nx + vy * ny + vz * nz) / dist
    v2 = vx * vx + vy * vy + vz * vz
    ok = _finite(*KINEMATIC_FIELDS) & (dist > 0)
    return {
        "normal_speed": F.when(ok, vn),
        "tangential_speed": F.when(ok, F.sqrt(F.greatest(v2 - vn * vn, F.lit(0.0)))),
        "relative_speed": F.when(ok, F.sqrt(v2)),
    }
