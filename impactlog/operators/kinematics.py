"""How hard the spheres meet: the relative velocity at each contact and per pair.

Velocities are written only by the wide layout; narrow lines get NULL speeds
and count as events without a measurement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from impactlog.functions.geometry import contact_speeds
from impactlog.functions.parse import is_finite
from impactlog.operators.events import PAIR
from impactlog.operators.timeline import with_bin

#: Fields of an event with the velocities of its particles.
VELOCITY_FIELDS = ["p1", "p2", "time", "p1vx", "p1vy", "p1vz", "p2vx", "p2vy", "p2vz"]


def contact_velocity(valid: DataFrame) -> DataFrame:
    """(path, line_no, p1, p2, time, normal_speed, tangential_speed, relative_speed) per valid event."""
    s = contact_speeds()
    return valid.select("path", "line_no", *PAIR, "time", *[c.alias(n) for n, c in s.items()])


def pair_contact_velocity(valid: DataFrame) -> DataFrame:
    """Per ordered pair: events, measured events and the mean / max closing speed.

    Columns: p1, p2, n_events, n_measured, mean_normal_speed, max_normal_speed,
    mean_tangential_speed.  One partial aggregate, so a hot pair is combined on
    the map side like any other.
    """
    return contact_velocity(valid).groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count("normal_speed").alias("n_measured"),
        F.avg("normal_speed").alias("mean_normal_speed"),
        F.max("normal_speed").alias("max_normal_speed"),
        F.avg("tangential_speed").alias("mean_tangential_speed"),
    )


def granular_temperature(valid: DataFrame, steps: int = 100) -> DataFrame:
    """(step, step_end, n_readings, temperature) per time step with a velocity reading.

    Each event gives one reading per particle; those that are not finite are left out.  The temperature
    is the mean squared distance of a step's readings from their mean velocity, divided by 3.  It comes
    from variances, which merge without taking differences of large squares, so that a fast common flow
    does not blur it.  ``valid`` is read twice and should be a written table.
    """
    reading = lambda n: F.struct(*[F.col(f"p{n}v{c}").alias(f"v{c}") for c in "xyz"])
    readings = with_bin(valid, steps, "step").select("step", "_w", F.explode(F.array(reading(1), reading(2))).alias("v"))
    for c in "xyz":
        readings = readings.where(is_finite(F.col(f"v.v{c}")))
    spread = F.var_pop("v.vx") + F.var_pop("v.vy") + F.var_pop("v.vz")
    return readings.groupBy("step", "_w").agg(F.count("*").alias("n_readings"), (spread / 3).alias("temperature")).select(
        "step", (F.col("step") * F.col("_w")).alias("step_end"), "n_readings", "temperature"
    )
