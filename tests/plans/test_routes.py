import math
import random

import pytest

from dayloom.functions.geo import EARTH_RADIUS_M
from dayloom.jobs import sql_for
from dayloom.plans.workouts import routes
from tests.builders import with_sequential_ids, response, workout_body
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    diff_results,
    expected_rows,
    land,
    collect_sorted_rows,
    override_settings,
)


def polyline(*points):
    encoded, previous = "", (0, 0)
    for point in points:
        scaled = [round(degrees * 1e5) for degrees in point]
        for delta in (scaled[0] - previous[0], scaled[1] - previous[1]):
            zigzag = -2 * delta - 1 if delta < 0 else 2 * delta
            while zigzag >= 32:
                encoded = encoded + chr(95 + zigzag % 32)
                zigzag = zigzag // 32
            encoded += chr(63 + zigzag)
        previous = scaled
    return encoded


def land_routes(landing, polylines, sports=("Run",)):
    responses = [
        response(
            n,
            workout_body(
                map={"polyline": line},
                sport_type=sports[n % len(sports)],
                moving_time=n % 7 or None,
            ),
        )
        for n, line in enumerate(polylines, 1)
    ]
    land(landing, "workout_responses", with_sequential_ids("response_id", responses))
    return str(landing)


def test_points_round_trip_and_malformed_polylines_are_flagged(spark, landing, lake):
    points = [(38.5, -120.2), (40.7, -120.95), (40.7, -120.95), (-43.252, 126.453)]
    line = polyline(*points)
    data_dir = land_routes(
        landing, [line, polyline((0, 0)), line + "_", line + "?", line + " ??"]
    )
    decoded_df = routes.workout_route_decode(spark, data_dir, lake.root)
    assert collect_sorted_rows(decoded_df, "activity_id", "valid", "points") == [
        (1, True, 4),
        (2, True, 1),
        *((n, False, None) for n in (3, 4, 5)),
    ]
    stored_df = lake.clean("workout_route_points").read().filter("activity_id = 1")
    assert [
        row[1:] for row in collect_sorted_rows(stored_df, "point_no", "lat", "lon")
    ] == points


@pytest.mark.parametrize("spread", [0.0004, 0.002, 0.003])
def test_repeat_routes_match_all_pairs_reference(spark, landing, spread):
    rng = random.Random(5)

    def jitter(lat, lon):
        shifted_lon = lon + rng.uniform(-spread, spread)
        return lat + rng.uniform(-spread, spread), (shifted_lon + 180) % 360 - 180

    locations = [(51.5, 0.0), (0.0, 180.0), (89.98, 10.0)]
    polylines = [
        polyline(
            jitter(lat, lon), (lat - rng.uniform(0.02, 0.026), lon), jitter(lat, lon)
        )
        for lat, lon in locations * 150
    ]
    single_point_polylines = [polyline(jitter(10, 10)) for _ in range(20)]
    data_dir = land_routes(
        landing, polylines + single_point_polylines, ["Run"] * 9 + ["Ride", None]
    )
    with override_settings(spark, CLUSTER_LIKE_SETTINGS):
        routes_df = routes.workout_repeat_routes(spark, data_dir)
        assert not diff_results(
            routes_df, expected_rows(sql_for("workout_repeat_routes"), data_dir)
        )


@pytest.mark.parametrize("bridged", [False, True])
def test_dense_cells_are_bisected_until_connectivity_is_resolved(spark, bridged):
    def make_shape_row(activity_id, along_m, across_m):
        # Start points lie on two parallel diagonals, so their bounding boxes are within matching distance.
        north = along_m + across_m
        east = along_m - across_m
        lat, lon = (
            math.degrees(metres / 2**0.5 / EARTH_RADIUS_M) for metres in (north, east)
        )
        return 1, activity_id, "Run", lat, lon, 1.0, 1.0, 5000.0

    rows = [make_shape_row(n, 5 + n % 400 / 20, 101 * (n // 400)) for n in range(800)]
    columns = "start_lat double, start_lon double, end_lat double, end_lon double, length_m double"
    shapes_df = spark.createDataFrame(
        rows + [make_shape_row(800, 15, 99.9)] * bridged,
        f"subject_id long, activity_id long, sport_type string, {columns}",
    )
    route_counts = dict(
        collect_sorted_rows(
            routes.assign_route_ids(shapes_df).groupBy("route_id").count()
        )
    )
    assert route_counts == ({0: 801} if bridged else {0: 400, 400: 400})
