"""Decode workout routes and cluster the workouts that follow the same route.

Two workouts with the same subject and sport are *linked* when they have nearby start points, nearby
end points and similar lengths. A *route* is a connected component of these links. Comparing all
pairs would be quadratic for someone who runs the same loop every day, so each workout is mapped to
a point in seven dimensions (start, end and length) and bucketed into a grid cell small enough that
all workouts in it are linked. Only neighbouring cells then need comparing, initially using one
representative workout each. Cells that are in range but still disconnected are bisected repeatedly
until a link is found or ruled out.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dayloom.functions import geo
from dayloom.operators.columns import union_by_name
from dayloom.operators.components import connected_components, with_component
from dayloom.operators.keyed import lookup
from dayloom.operators.ordered import with_row_number
from dayloom.plans.workouts.documents import WORKOUT, clean_workouts
from dayloom.session import materialize
from dayloom.sinks.lake import Lake
from dayloom.sources.landing import Landing

PROXIMITY_THRESHOLD_M = 100.0
MIN_LENGTH_RATIO = 0.9

_SCOPE_COLUMNS = ["subject_id"]
_SPORT_KEY = ["subject_id", "sport_type"]
_SHAPE_COLUMNS = ["start_lat", "start_lon", "end_lat", "end_lon", "length_m"]

# Axes are scaled so that linked workouts are at most 1 apart in start, in end and in length.
_AXIS_GROUPS = ((0, 1, 2), (3, 4, 5), (6,))
_AXES = range(7)
_SEARCH_RADIUS = 1.000001
# Just under 1 / sqrt(3), so that even opposite corners of a cell are linked.
_CELL_WIDTH = 0.577
_BLOCK_WIDTH = 8 * _CELL_WIDTH
_MAX_BRUTE_FORCE_WORKOUTS = 64


def decode_route_points(workouts: DataFrame) -> DataFrame:
    """Decode valid polylines into numbered points, with the metres from the previous point."""
    deltas = workouts.filter(geo.is_polyline(F.col("map_polyline"))).select(
        *WORKOUT, F.posexplode(geo.split_polyline_deltas(F.col("map_polyline")))
    )
    route_window = Window.partitionBy(*WORKOUT).orderBy("pos")
    cumulative_window = route_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    lat, lon = (
        F.sum(delta).over(cumulative_window) / geo.POLYLINE_UNITS_PER_DEGREE
        for delta in geo.decode_delta(F.col("col"))
    )
    previous_point = (F.lag("lat").over(route_window), F.lag("lon").over(route_window))
    return deltas.withColumns({"lat": lat, "lon": lon}).select(
        *WORKOUT,
        F.expr("pos + 1 AS point_no"),
        "lat",
        "lon",
        geo.great_circle_m(*previous_point, F.col("lat"), F.col("lon")).alias("step_m"),
    )


def summarise_routes(points: DataFrame) -> DataFrame:
    """Return the point count, start and end coordinates, and length of each route."""
    return points.groupBy(*WORKOUT).agg(
        F.max("point_no").alias("points"),
        F.min_by("lat", "point_no").alias("start_lat"),
        F.min_by("lon", "point_no").alias("start_lon"),
        F.max_by("lat", "point_no").alias("end_lat"),
        F.max_by("lon", "point_no").alias("end_lon"),
        F.expr("coalesce(sum(step_m), 0) AS length_m"),
    )


def assign_route_ids(
    shapes: DataFrame, brute_force_limit: int = _MAX_BRUTE_FORCE_WORKOUTS
) -> DataFrame:
    """Add ``route_id``: the lowest activity id among the workouts on the same route.

    ``shapes`` has the columns of :func:`summarise_routes` plus ``sport_type``. Workouts are
    compared pairwise only between bounding boxes with at most ``brute_force_limit`` workouts each.
    The limit affects performance but not the result.
    """
    indexed_shapes = materialize(_place(shapes))
    members = indexed_shapes.filter("sport_type IS NOT NULL AND NOT isnan(length_m)")
    cells = materialize(
        members.groupBy(*_SPORT_KEY, "cell").agg(
            F.min("activity_id").alias("cell_id"),
            F.min_by("shape", "activity_id").alias("shape"),
            *_bounding_box_aggregates(),
        )
    )
    indexed_shapes = lookup(
        indexed_shapes,
        cells.select(*_SPORT_KEY, "cell", "cell_id"),
        [*_SPORT_KEY, "cell"],
    )
    neighbours = materialize(_find_neighbouring_cells(cells))
    components = connected_components(neighbours.filter("linked"), _SCOPE_COLUMNS)

    unlinked_pairs = neighbours.filter("NOT linked")
    for side in "ab":
        unlinked_pairs = with_component(
            unlinked_pairs, side, components, f"route_{side}", _SCOPE_COLUMNS
        )
    unlinked_pairs = unlinked_pairs.filter("route_a <> route_b")
    if not unlinked_pairs.isEmpty():
        known_links = components.toDF(*_SCOPE_COLUMNS, "a", "b")
        components = connected_components(
            known_links.union(
                _find_linked_cells(unlinked_pairs, indexed_shapes, brute_force_limit)
            ),
            _SCOPE_COLUMNS,
        )

    nodes = indexed_shapes.withColumn("cell_id", F.coalesce("cell_id", "activity_id"))
    with_route_ids = with_component(
        nodes, "cell_id", components, "route_id", _SCOPE_COLUMNS
    )
    return with_route_ids.select(*shapes.columns, "route_id")


def _place(shapes: DataFrame) -> DataFrame:
    endpoints = (
        geo.cartesian_m(F.col(f"{prefix}_lat"), F.col(f"{prefix}_lon"))
        for prefix in ("start", "end")
    )
    # log(0) is null, so zero-length routes get a sentinel value far from every other length.
    scaled_length = F.coalesce(
        F.log("length_m") / -math.log(MIN_LENGTH_RATIO), F.lit(-1e6)
    )
    point = F.array(
        *(
            metres / PROXIMITY_THRESHOLD_M
            for endpoint in endpoints
            for metres in endpoint
        ),
        scaled_length,
    )
    return shapes.withColumns(
        {"shape": F.struct(*_SHAPE_COLUMNS), "point": point}
    ).withColumn("cell", F.expr(f"transform(point, x -> floor(x / {_CELL_WIDTH}D))"))


def _bounding_box_aggregates() -> list[Column]:
    """Return aggregates for the ``low`` and ``high`` corners of a group's bounding box."""
    return [
        F.array(*(agg_func(F.col("point")[axis]) for axis in _AXES)).alias(name)
        for name, agg_func in (("low", F.min), ("high", F.max))
    ]


def _is_same_route(a: Column, b: Column) -> Column:
    return (
        (
            geo.great_circle_m(a.start_lat, a.start_lon, b.start_lat, b.start_lon)
            <= PROXIMITY_THRESHOLD_M
        )
        & (
            geo.great_circle_m(a.end_lat, a.end_lon, b.end_lat, b.end_lon)
            <= PROXIMITY_THRESHOLD_M
        )
        & (
            F.least(a.length_m, b.length_m)
            >= MIN_LENGTH_RATIO * F.greatest(a.length_m, b.length_m)
        )
    )


def _boxes_in_range_sql(low_a: str, high_a: str, low_b: str, high_b: str) -> str:
    """Build a SQL predicate for whether two boxes are close enough to contain a linked pair."""

    def squared_gap(axis: int) -> str:
        gaps = f"{low_a}[{axis}] - {high_b}[{axis}], {low_b}[{axis}] - {high_a}[{axis}]"
        return f"pow(greatest({gaps}, 0), 2)"

    squared_distances = (" + ".join(map(squared_gap, axes)) for axes in _AXIS_GROUPS)
    return " AND ".join(
        f"{distance} <= {_SEARCH_RADIUS}" for distance in squared_distances
    )


def _find_neighbouring_cells(cells: DataFrame) -> DataFrame:
    """Return the cell pairs in range, flagging those whose representative workouts are linked."""

    def select_join_side(side: str) -> DataFrame:
        columns = (
            f"{column} AS {column}_{side}" for column in ("shape", "low", "high")
        )
        return cells.selectExpr(*_SPORT_KEY, f"cell_id AS {side}", *columns)

    def block_index_sql(position: str) -> str:
        return f"floor(({position}) / {_BLOCK_WIDTH}D)"

    # Use coarse grid blocks as join keys. Each left cell is keyed by the block of its low corner.
    # Each right cell is replicated to every block that could contain a neighbour's low corner.
    block_columns = [f"block_{axis}" for axis in _AXES]
    left_cells = select_join_side("a").withColumns(
        {block_columns[x]: F.expr(block_index_sql(f"low_a[{x}]")) for x in _AXES}
    )
    right_cells = select_join_side("b")
    for axis in _AXES:
        first_block = block_index_sql(f"low_b[{axis}] - {_SEARCH_RADIUS + _CELL_WIDTH}")
        last_block = block_index_sql(f"high_b[{axis}] + {_SEARCH_RADIUS}")
        right_cells = right_cells.withColumn(
            block_columns[axis],
            F.expr(f"explode(sequence({first_block}, {last_block}))"),
        )
    return (
        left_cells.join(right_cells, [*_SPORT_KEY, *block_columns])
        .filter(
            "a < b AND " + _boxes_in_range_sql("low_a", "high_a", "low_b", "high_b")
        )
        .withColumn("linked", _is_same_route(F.col("shape_a"), F.col("shape_b")))
        .drop("sport_type", "shape_a", "shape_b", *block_columns)
    )


def _find_linked_cells(
    cell_pairs: DataFrame, indexed_shapes: DataFrame, brute_force_limit: int
) -> DataFrame:
    """Return the cell pairs connected by at least one pair of linked workouts.

    Each cell starts as one bounding box. A pair of boxes is resolved when they are out of range,
    when a link between them is found, or when both are small enough to compare exhaustively.
    Otherwise the oversized boxes are bisected. This caps the workout pairs per join key at
    ``brute_force_limit`` squared.
    """
    pair_key = [*_SCOPE_COLUMNS, "a", "b"]
    box_key = [*_SCOPE_COLUMNS, "box"]
    pairs = materialize(cell_pairs.selectExpr(*pair_key, "a AS box_a", "b AS box_b"))
    members = indexed_shapes.selectExpr(
        *_SCOPE_COLUMNS, "cell_id AS box", "point", "shape"
    ).distinct()
    links = []
    while not pairs.isEmpty():
        active_boxes = pairs.selectExpr(
            *_SCOPE_COLUMNS, "explode(array(box_a, box_b)) AS box"
        ).distinct()
        members = materialize(lookup(members, active_boxes, box_key, "left_semi"))
        boxes = materialize(_build_bounding_boxes(members, brute_force_limit))
        for side in "ab":
            box_structs = boxes.selectExpr(
                *_SCOPE_COLUMNS, f"box AS box_{side}", f"struct(*) AS of_{side}"
            )
            pairs = lookup(
                pairs, box_structs, [*_SCOPE_COLUMNS, f"box_{side}"], "inner"
            )
        is_linked = F.exists(
            "of_a.tried",
            lambda a: F.exists("of_b.tried", lambda b: _is_same_route(a, b)),
        )
        pairs = materialize(
            pairs.filter(
                _boxes_in_range_sql("of_a.low", "of_a.high", "of_b.low", "of_b.high")
            ).select(
                *pair_key,
                is_linked.alias("linked"),
                *(F.col(f"of_{side}.parts").alias(f"parts_{side}") for side in "ab"),
            )
        )
        links.append(pairs.filter("linked").select(*pair_key).distinct())
        pairs = materialize(
            lookup(
                pairs.filter("size(parts_a) + size(parts_b) > 2"),
                links[-1],
                pair_key,
                "anti",
            )
            .withColumn("box_a", F.explode("parts_a"))
            .select(*pair_key, "box_a", F.explode("parts_b").alias("box_b"))
        )
        child_index_sql = (
            "IF(point[axis] - low[axis] < high[axis] - point[axis], 1, -1)"
        )
        members = lookup(members, boxes, box_key, "inner").selectExpr(
            *_SCOPE_COLUMNS,
            f"element_at(parts, {child_index_sql}) AS box",
            "point",
            "shape",
        )
    return union_by_name(links)


def _build_bounding_boxes(members: DataFrame, brute_force_limit: int) -> DataFrame:
    """Return each box's corners and split ``axis``.

    ``tried`` holds the shapes to compare. ``parts`` holds the ids of the two child boxes, or the
    box's own id if it is not split.
    """
    box_key = [*_SCOPE_COLUMNS, "box"]
    widest_axis_sql = "array_max(transform(high, (x, axis) -> (x - low[axis] AS width, axis AS axis)))"
    boxes = (
        members.groupBy(*box_key)
        .agg(
            *_bounding_box_aggregates(),
            F.min("shape").alias("first"),
            (F.count("*") > brute_force_limit).alias("many"),
        )
        .withColumn("axis", F.expr(widest_axis_sql).axis)
    )
    small_box_members = lookup(members, boxes.filter("NOT many"), box_key, "left_semi")
    shapes_per_box = small_box_members.groupBy(*box_key).agg(
        F.collect_list("shape").alias("shapes")
    )
    child_ids_sql = "array(xxhash64(box, 1), xxhash64(box, 2))"
    return boxes.join(shapes_per_box, box_key, "left").selectExpr(
        *box_key,
        "low",
        "high",
        "axis",
        "coalesce(shapes, array(first)) AS tried",
        f"IF(many AND low <> high, {child_ids_sql}, array(box)) AS parts",
    )


def workout_route_decode(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write each workout's route points to the lake, and return route endpoints and lengths."""
    workouts = clean_workouts(Landing(spark, data_dir))
    polylines = materialize(workouts.select(*WORKOUT, "map_polyline").dropna())
    points = (
        Lake(spark, lake_dir)
        .clean("workout_route_points")
        .overwrite(decode_route_points(polylines))
    )
    validity = polylines.select(
        *WORKOUT, geo.is_polyline(F.col("map_polyline")).alias("valid")
    )
    return validity.join(summarise_routes(points), WORKOUT, "left")


def workout_repeat_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each subject's workouts by route, and rank the efforts on each route by moving time."""
    columns = [*WORKOUT, "sport_type", "moving_time"]
    cleaned = clean_workouts(Landing(spark, data_dir))
    workouts = materialize(cleaned.select(*columns, "map_polyline"))
    shapes = summarise_routes(decode_route_points(workouts)).join(
        workouts.select(*columns), WORKOUT
    )
    efforts = assign_route_ids(shapes).select(*WORKOUT, "route_id", "moving_time")
    fastest_first = [F.asc_nulls_last("moving_time"), "activity_id"]
    return with_row_number(
        efforts, ["subject_id", "route_id"], fastest_first
    ).selectExpr(
        *WORKOUT,
        "route_id",
        "int(group_size) AS efforts",
        "int(position) AS effort_rank",
    )
