"""The nearest other places by a few coordinates, exactly and without
comparing all pairs.

Space is cut into cubes.  A point looks into the two cubes per dimension that
surround it most closely; whatever lies outside is at least as far away as the
border of that block.  If the points found inside are nearer than the border,
they are the nearest of all.  Otherwise the point looks again among cubes of
twice the size.  The first cubes are so small that none holds many points, and
a point gets to larger ones only where points are few, so the work stays in
proportion to the number of points.
"""

from __future__ import annotations

from functools import reduce
from itertools import product
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from almanac.storage import stored

#: The first cubes hold at most this many points each, if cubes of 2**-FINEST can part them.
FULL_CUBE = 64
FINEST = 19
#: Points of larger cubes are looked through in lists of about this many.
LONGEST_LIST = 1_000
#: Coordinates that form the cubes; distances count all of them.
CUBE_DIMENSIONS = 3
DECIMALS = 9


def _cube(places: list[F.Column]) -> F.Column:
    return reduce(lambda key, place: F.shiftleft(key, 21).bitwiseOR(place + 2), places, F.lit(0).cast("long"))


def _held_by(level: int, columns: list[str]) -> F.Column:
    return _cube([F.floor(F.col(c) * 2.0**level).cast("long") for c in columns])


def _fullest(spots: DataFrame, level: int, columns: list[str]) -> int:
    return spots.groupBy(_held_by(level, columns).alias("cube")).count().agg(F.max("count")).first()[0] or 0


def _first_level(spots: DataFrame, columns: list[str]) -> int:
    level = 2
    while level < FINEST and _fullest(spots, level, columns) > FULL_CUBE:
        level += 1
    return level


def _found(open_spots: DataFrame, spots: DataFrame, level: int, columns: list[str], k: int) -> DataFrame:
    """The ``k`` nearest places in the block around each open spot, as
    (spot, border, near), nearest first.

    A cube's points are one list or a few, of which each spot that looks into the
    cube keeps the ``k`` nearest at once: no pair of points is ever shuffled."""
    size = 2.0**-level
    lower = [F.floor(F.col(c) / size - 0.5).cast("long") for c in columns[:CUBE_DIMENSIONS]]
    border = F.least(*[side for c, low in zip(columns, lower) for side in (F.col(c) - low * size, (low + 2) * size - F.col(c))])
    cubes = F.array(*[_cube([low + step for low, step in zip(lower, steps)]) for steps in product((0, 1), repeat=CUBE_DIMENSIONS)])
    asking = open_spots.select("spot", *[F.col(c).alias(f"_{c}") for c in columns], border.alias("border"), F.explode(cubes).alias("cube"))
    if open_spots.count() <= 10_000:
        asking = F.broadcast(asking)
    lists = ceil(_fullest(spots, level, columns[:CUBE_DIMENSIONS]) / LONGEST_LIST)
    held = (
        spots.groupBy(_held_by(level, columns[:CUBE_DIMENSIONS]).alias("cube"), F.pmod(F.xxhash64(*columns), F.lit(max(lists, 1))).alias("list"))
        .agg(F.collect_list(F.struct("codes", *columns)).alias("held"))
    )

    def apart(p: F.Column) -> F.Column:
        return F.round(F.sqrt(sum(((p[c] - F.col(f"_{c}")) ** 2 for c in columns), F.lit(0.0))), DECIMALS)

    def nearest(places: F.Column) -> F.Column:
        return F.slice(F.sort_array(places), 1, k)

    # The k nearest places lie at the k nearest spots, of which those with smaller codes come first.
    at_spots = nearest(F.transform("held", lambda p: F.struct(apart(p).alias("distance"), p["codes"].alias("codes"))))
    seen = held.join(asking, "cube").select("spot", "border", at_spots.alias("at"))
    places = F.flatten(F.transform("at", lambda s: F.transform(s["codes"], lambda c: F.struct(s["distance"].alias("distance"), c.alias("peer_code")))))
    return (
        seen.select("spot", "border", nearest(places).alias("near"))
        .groupBy("spot").agg(F.first("border").alias("border"), nearest(F.flatten(F.collect_list("near"))).alias("near"))
    )


def nearest_places(points: DataFrame, columns: list[str], k: int = 5) -> DataFrame:
    """``municipality_code, peer_rank, peer_code, distance``: the ``k`` nearest
    other places of each place, nearest first, ties by smaller code.

    ``columns`` hold at least three coordinates between 0 and 1; the distance is Euclidean,
    rounded to nine decimals.  Places at one spot search together, and only the
    smallest codes of a spot can be anyone's peers, so a spot that many places
    share is no harder than others."""
    places = stored(points.select("municipality_code", *[(F.col(c) + 0.0).alias(c) for c in columns]))
    at_spot = Window.partitionBy(*columns).orderBy("municipality_code")
    spots = stored(
        places.withColumn("_n", F.row_number().over(at_spot)).where(F.col("_n") <= k + 1)
        .groupBy(*columns).agg(F.min("municipality_code").alias("spot"), F.sort_array(F.collect_list("municipality_code")).alias("codes"))
    )
    level = _first_level(spots, columns[:CUBE_DIMENSIONS])
    left, done = spots.drop("codes"), []
    while True:
        found = stored(_found(left, spots, level, columns, k + 1))
        if level < 0:  # one block holds all places
            done.append(found)
            break
        whole = (F.size("near") == k + 1) & (F.get("near", F.lit(k))["distance"] + 2 * 10.0**-DECIMALS < F.col("border"))
        done.append(found.where(whole))
        left = stored(left.join(done[-1], "spot", "left_anti"))
        if left.isEmpty():
            break
        level -= 1
    lists = reduce(DataFrame.unionByName, done).select("spot", "near")
    named = spots.join(lists, "spot").select(*columns, "near")
    others = F.slice(F.filter("near", lambda p: p["peer_code"] != F.col("municipality_code")), 1, k)
    return (
        places.join(named, columns).select("municipality_code", F.posexplode(others).alias("_i", "_p"))
        .select("municipality_code", (F.col("_i") + 1).alias("peer_rank"), "_p.peer_code", "_p.distance")
    )
