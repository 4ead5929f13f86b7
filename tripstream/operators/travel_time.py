"""Predict at its START how long a ride will take, from finished rides of similar length.

The model is a small table.  Rides are put in bands of distance that grow by
a constant factor, and each band holds its median minutes a kilometre.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstream.functions import geo
from tripstream.functions.time import micros
from tripstream.operators.dedup import ride_pairs
from tripstream.operators.rides import COORDS

#: Prediction when nothing could be learnt yet.
DEFAULT_MINUTES = 15.0
#: Longest distance in km that says something; coordinates farther apart are treated as missing.
FARTHEST = 1e5


def minutes_taken() -> Column:
    return (micros("end.event_time") - micros("start.event_time")) / 60_000_000.0


def with_band(pairs: DataFrame) -> DataFrame:
    """Add ``km``, one more than the planar length of the ride, and its ``band``; both null if unknown."""
    km = geo.planar_distance_km(*(f"start.{c}" for c in COORDS), corrected=True)
    return pairs.withColumn("km", F.when(km < FARTHEST, km + 1)).withColumn("band", F.floor(2 * F.log2("km")))


def learn(rides: DataFrame) -> DataFrame:
    """The model: ``band``, ``pace`` (median minutes a km) and ``minutes`` (median).

    The row without a band covers all rides.  Rides that take no time are left out.
    """
    done = with_band(ride_pairs(rides, COORDS)).withColumn("minutes", minutes_taken()).where("minutes > 0")
    medians = [F.percentile_approx(F.col("minutes") / F.col("km"), 0.5).alias("pace"),
               F.percentile_approx("minutes", 0.5).alias("minutes")]
    bands = done.where("band is not null").groupBy("band").agg(*medians)
    return bands.unionByName(done.agg(*medians).withColumn("band", F.lit(None).cast("long")))


def predict(pairs: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_minutes`` to rides with a ``start``.

    Rides of unknown length or an unseen band get the median of all rides.  The
    model has at most some forty rows, so it is sent to every task.
    """
    usual = model.where("band is null").agg(F.max("minutes")).first()[0] or DEFAULT_MINUTES
    bands = model.where("band is not null").select("band", "pace")
    joined = with_band(pairs).join(F.broadcast(bands), "band", "left")
    guess = F.coalesce(F.col("pace") * F.col("km"), F.lit(usual))
    return joined.withColumn("predicted_minutes", guess).drop("band", "km", "pace")
