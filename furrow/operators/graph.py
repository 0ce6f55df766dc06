"""Connected components on DataFrames, and the two groupings built on them.

Components are found by min-label propagation with pointer jumping: every
node takes the smallest label among itself and its neighbours, then the label
of its label. Each round is a join and an aggregate (map-side combined, so a
hub node costs one partial minimum per partition, not its edge list); the
labels are checkpointed every round to cut lineage. Rounds stop when no label
changes; pointer jumping halves chains, so long paths need few rounds.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.functions import EARTH_RADIUS_M, haversine_m
from furrow.session import shared_root


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of an undirected edge list (src, dst)
    of longs; the component is its smallest node id.

    Runs until no label changes, however long the chains are."""
    shared_root(edges.sparkSession)
    # Both directions come from one evaluation: edges that a task picks by the
    # order in which its rows arrive can differ between two.
    directions = F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = edges.select(F.inline(directions))
    both = both.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).distinct().checkpoint()
    links = both.where(F.col("src") != F.col("dst"))
    labels = both.groupBy(F.col("src").alias("node")).agg(F.min(F.least("src", "dst")).alias("label")).checkpoint()
    while True:
        # neighbours' labels
        spread = (
            links.join(labels.withColumnRenamed("node", "dst"), "dst")
            .groupBy(F.col("src").alias("node"))
            .agg(F.min("label").alias("near"))
        )
        step = labels.join(spread, "node", "left").select(
            "node", F.col("label").alias("old"), F.least("label", "near").alias("label")
        )
        # pointer jumping: adopt the label of the label
        target = step.select(F.col("node").alias("label"), F.col("label").alias("further"))
        jump = step.join(target, "label", "left").select("node", "old", F.least("label", "further").alias("label")).checkpoint()
        labels = jump.select("node", "label")
        if jump.where(F.col("old") != F.col("label")).isEmpty():
            return labels.select("node", F.col("label").alias("component"))


def driver_vehicle_groups(raw_wialon: DataFrame) -> DataFrame:
    """Groups of drivers and trackers joined by shared use.

    Node ids: drivers are 2*id, trackers 2*id + 1, so both kinds share one
    id space; the group id is the smallest driver id in the component.
    """
    pairs = raw_wialon.where(F.col("driverId").isNotNull() & F.col("unit_id").isNotNull()).select(
        "driverId", "unit_id"
    ).distinct()
    edges = pairs.select((F.col("driverId") * 2).alias("src"), (F.col("unit_id") * 2 + 1).alias("dst"))
    comp = connected_components(edges)
    kind = F.when(F.pmod(F.col("node"), F.lit(2)) == 0, F.lit("driver")).otherwise(F.lit("tracker"))
    nodes = comp.select(
        kind.alias("node_kind"), F.floor(F.col("node") / 2).cast("long").alias("node_id"), "component"
    )
    groups = nodes.groupBy("component").agg(
        F.min(F.when(F.col("node_kind") == "driver", F.col("node_id"))).alias("group_id"),
        F.sum((F.col("node_kind") == "driver").cast("long")).alias("group_drivers"),
        F.sum((F.col("node_kind") == "tracker").cast("long")).alias("group_trackers"),
    )
    return nodes.join(groups, "component").select("node_kind", "node_id", "group_id", "group_drivers", "group_trackers")


# Grid for linking points within a radius: a cell of 0.0006 degrees is at
# most about 94 m across anywhere on Earth, so all points of one cell lie
# within 100 m of each other and belong to one cluster.
CELL_DEG = 0.0006
_M_PER_DEG = 2 * math.pi * EARTH_RADIUS_M / 360.0


# Sub-cells refine a pair of cells whose point boxes leave the link in doubt.
SUB_CELLS = 8


def _cell_id(i: Column, j: Column, bits: int = 21) -> Column:
    offset = 1 << (bits - 1)
    return (i + F.lit(offset)) * F.lit(1 << bits) + (j + F.lit(offset))


def _box_verdict(radius_m: float) -> Column:
    """'in' when every point of box (x0..x1, y0..y1) is within the radius of
    every point of box (u0..u1, v0..v1), 'out' when none is, else 'check'.

    Planar bounds with the cosine at the box edges and a 1% margin, which is
    safe at these distances."""
    max_abs_lat = F.greatest(F.abs("y0"), F.abs("y1"), F.abs("v0"), F.abs("v1"))
    min_abs_lat = F.least(F.abs("y0"), F.abs("y1"), F.abs("v0"), F.abs("v1"))
    m = F.lit(_M_PER_DEG)
    gap_y = F.greatest(F.lit(0.0), F.col("v0") - F.col("y1"), F.col("y0") - F.col("v1")) * m
    gap_x = F.greatest(F.lit(0.0), F.col("u0") - F.col("x1"), F.col("x0") - F.col("u1")) * m * F.cos(F.radians(max_abs_lat))
    span_y = (F.greatest(F.col("y1"), F.col("v1")) - F.least(F.col("y0"), F.col("v0"))) * m
    span_x = (F.greatest(F.col("x1"), F.col("u1")) - F.least(F.col("x0"), F.col("u0"))) * m * F.cos(F.radians(min_abs_lat))
    near = F.sqrt(gap_x * gap_x + gap_y * gap_y)
    far = F.sqrt(span_x * span_x + span_y * span_y)
    return (
        F.when(far * F.lit(1.01) < F.lit(radius_m), F.lit("in"))
        .when(near * F.lit(0.99) > F.lit(radius_m), F.lit("out"))
        .otherwise(F.lit("check"))
    )


def _boxes(df: DataFrame, keys: list[str], prefix: tuple[str, str, str, str]) -> DataFrame:
    x0, x1, y0, y1 = prefix
    return df.groupBy(*keys).agg(
        F.min("lon").alias(x0), F.max("lon").alias(x1), F.min("lat").alias(y0), F.max("lat").alias(y1)
    )


def proximity_clusters(points: DataFrame, radius_m: float = 100.0) -> DataFrame:
    """Cluster id for every point (lon, lat, ...) linked transitively within
    ``radius_m`` (at most 100 m with the fixed grid).

    Points of one grid cell are linked without comparing them. Two cells are
    compared only if they can be within the radius; a pair is linked at once
    when their point boxes are surely within it and dropped when surely
    beyond it. Pairs still in doubt are refined through sub-cells the same
    way, and only sub-cell pairs still in doubt compare their points (already
    reduced to distinct positions) one by one.
    """
    if radius_m > 100.0:
        raise ValueError("the grid links points within at most 100 m")
    shared_root(points.sparkSession)
    # The points feed several branches below; materialize them once.
    points = points.checkpoint()
    lat_span = F.lit(CELL_DEG)
    p = points.withColumn("_i", F.floor(F.col("lat") / lat_span).cast("long")).withColumn(
        "_j", F.floor(F.col("lon") / lat_span).cast("long")
    ).withColumn("_cell", _cell_id(F.col("_i"), F.col("_j")))
    pos = p.select("_cell", "_i", "_j", "lon", "lat").distinct()
    boxes = _boxes(pos, ["_cell", "_i", "_j"], ("x0", "x1", "y0", "y1"))
    # Neighbour offsets that can reach within the radius: 2 rows up or down;
    # columns as far as the radius spans at the cell row's poleward edge.
    pole_lat = F.greatest(F.abs(F.col("_i") * lat_span), F.abs((F.col("_i") + 1) * lat_span))
    width_m = F.greatest(F.lit(CELL_DEG * _M_PER_DEG) * F.cos(F.radians(F.least(pole_lat + 2 * CELL_DEG, F.lit(89.9)))), F.lit(1e-3))
    reach = F.ceil(F.lit(radius_m) / width_m).cast("int") + 1
    cand = boxes.select(
        "_cell", "_i", "_j", "x0", "x1", "y0", "y1",
        F.explode(F.sequence(F.lit(-2), F.lit(2))).alias("_di"),
        reach.alias("_reach"),
    ).select("*", F.explode(F.sequence(-F.col("_reach"), F.col("_reach"))).alias("_dj"))
    cand = cand.where((F.col("_di") > 0) | ((F.col("_di") == 0) & (F.col("_dj") > 0))).withColumn(
        "_other", _cell_id(F.col("_i") + F.col("_di"), F.col("_j") + F.col("_dj"))
    )
    b2 = boxes.select(
        F.col("_cell").alias("_other"),
        F.col("x0").alias("u0"), F.col("x1").alias("u1"), F.col("y0").alias("v0"), F.col("y1").alias("v1"),
    )
    pairs = cand.join(b2, "_other")
    classified = pairs.select("_cell", "_other", _box_verdict(radius_m).alias("k"))
    linked = classified.where(F.col("k") == "in").select(F.col("_cell").alias("src"), F.col("_other").alias("dst"))
    check = classified.where(F.col("k") == "check").select("_cell", "_other")

    # Cell pairs in doubt: compare their sub-cells (at most SUB_CELLS^2 each
    # side) the same way; any sure sub-cell link links the cells, and points
    # are compared only inside sub-cell pairs still in doubt.
    sub_deg = F.lit(CELL_DEG / SUB_CELLS)
    sub = pos.withColumn(
        "_s",
        _cell_id(F.floor(F.col("lat") / sub_deg).cast("long"), F.floor(F.col("lon") / sub_deg).cast("long"), bits=24),
    )
    sa = _boxes(sub, ["_cell", "_s"], ("x0", "x1", "y0", "y1")).withColumnRenamed("_s", "_sa")
    sb = _boxes(sub, ["_cell", "_s"], ("u0", "u1", "v0", "v1")).withColumnRenamed("_s", "_sb").withColumnRenamed(
        "_cell", "_other"
    )
    sub_pairs = check.join(sa, "_cell").join(sb, "_other").select(
        "_cell", "_other", "_sa", "_sb", _box_verdict(radius_m).alias("k")
    )
    sub_linked = sub_pairs.where(F.col("k") == "in").select("_cell", "_other").distinct()
    doubt = sub_pairs.where(F.col("k") == "check").join(sub_linked, ["_cell", "_other"], "left_anti")
    a = sub.select("_cell", F.col("_s").alias("_sa"), F.col("lon").alias("ax"), F.col("lat").alias("ay"))
    b = sub.select(F.col("_cell").alias("_other"), F.col("_s").alias("_sb"), F.col("lon").alias("bx"), F.col("lat").alias("by"))
    close = (
        doubt.join(a, ["_cell", "_sa"])
        .join(b, ["_other", "_sb"])
        .where(haversine_m(F.col("ax"), F.col("ay"), F.col("bx"), F.col("by")) <= F.lit(radius_m))
        .select(F.col("_cell").alias("src"), F.col("_other").alias("dst"))
        .distinct()
    )
    linked = linked.unionByName(sub_linked.select(F.col("_cell").alias("src"), F.col("_other").alias("dst")))
    self_loops = boxes.select(F.col("_cell").alias("src"), F.col("_cell").alias("dst"))
    comp = connected_components(linked.unionByName(close).unionByName(self_loops))
    return p.join(comp.withColumnRenamed("node", "_cell"), "_cell").drop("_i", "_j")


def yard_clusters(runs: DataFrame, min_points: int = 3) -> DataFrame:
    """Clusters of run start and end points within 100 m of each other."""
    starts = runs.where(F.col("runStartPoint").isNotNull()).select(
        "vehicleId", F.col("runStartPoint.lon").alias("lon"), F.col("runStartPoint.lat").alias("lat")
    )
    ends = runs.where(F.col("runEndPoint").isNotNull()).select(
        "vehicleId", F.col("runEndPoint.lon").alias("lon"), F.col("runEndPoint.lat").alias("lat")
    )
    clustered = proximity_clusters(starts.unionByName(ends))
    g = clustered.groupBy("component").agg(
        F.min(F.struct("lon", "lat")).alias("anchor"),
        F.count(F.lit(1)).alias("points"),
        F.countDistinct("vehicleId").alias("vehicles"),
        F.min("lon").alias("min_lon"),
        F.max("lon").alias("max_lon"),
        F.min("lat").alias("min_lat"),
        F.max("lat").alias("max_lat"),
    )
    return g.where(F.col("points") >= min_points).select(
        F.col("anchor.lon").alias("anchor_lon"),
        F.col("anchor.lat").alias("anchor_lat"),
        F.col("points").cast("long"),
        F.col("vehicles").cast("long"),
        "min_lon",
        "max_lon",
        "min_lat",
        "max_lat",
    )
