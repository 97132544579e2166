import numpy as np
import pytest
from pyspark.sql import functions as F
from rows import place, make_plan_request, collect_sorted_tuples

from fairday.jobs import planning
from fairday.operators import schedules, shared_plans, spots
from fairday.operators.nearest import NearestJoin
from fairday.operators.ordering import top
from fairday.session import materialize
from fairday.sources.commits import Table
from fairday.sources.text_files import read_log_files

LIMIT = 3


@pytest.fixture(scope="module")
def city():
    """Generate increasingly dense clusters of places, some with identical coordinates, and nearby searches."""
    rng = np.random.default_rng(5)
    centre = np.array([-0.001, 10.249])
    points = np.vstack(
        [
            centre + rng.normal(scale=scale, size=(400, 2))
            for scale in (0.2, 0.01, 1e-4, 0)
        ]
    )
    origins = np.vstack(
        [centre + rng.normal(scale=scale, size=(100, 2)) for scale in (0.1, 0.01, 1e-4)]
    )
    return (
        rng.permutation(points),
        origins,
        rng.choice([0.002, 0.02, 0.2], size=(300, 2)),
    )


def brute_force_nearest(
    points: np.ndarray, origins: np.ndarray, half_extents: np.ndarray
) -> list[tuple]:
    neighbours = []
    for search_id, (origin, half_extent) in enumerate(
        zip(origins, half_extents, strict=True)
    ):
        hav_deltas = np.sin(np.radians(points - origin) / 2) ** 2
        haversine = (
            hav_deltas[:, 0]
            + np.cos(np.radians(origin[0]))
            * np.cos(np.radians(points[:, 0]))
            * hav_deltas[:, 1]
        )
        distances_m = (2 * 6_371_000 * np.arcsin(np.sqrt(haversine))).astype(int)
        ids_in_bbox = np.flatnonzero(
            (np.abs(points - origin) <= half_extent).all(axis=1)
        )
        neighbours += sorted(
            (search_id, distances_m[place_id], place_id) for place_id in ids_in_bbox
        )[:LIMIT]
    return neighbours


@pytest.mark.parametrize(
    ("busy", "crowded", "most_pairs"),
    [(10**6, 10**6, 480_000), (20, 10**6, 15_000), (20, 60, 30_000)],
)
def test_nearest_join_matches_brute_force_for_each_strategy(
    make, city, busy, crowded, most_pairs
):
    points, origins, half_extents = city
    places = make(
        "places", [place(i, "cafe", *point) for i, point in enumerate(points)]
    )
    columns = ("search_id", "kind", "latitude", "longitude", "lat_reach", "lon_reach")
    searches = make(
        "search_id int, kind string, latitude double, longitude double, lat_reach double, lon_reach double",
        [
            dict(zip(columns, (i, "cafe", *origins[i], *half_extents[i]), strict=True))
            for i in range(len(origins))
        ],
    )
    pairs = materialize(
        NearestJoin(["search_id"], ["kind"], LIMIT, busy, crowded).candidates(
            searches, places
        )
    )
    nearest = top(pairs, ["search_id"], ["distance_m", "place_id"], LIMIT)
    assert collect_sorted_tuples(
        nearest, "search_id", "distance_m", "place_id"
    ) == brute_force_nearest(*city)
    assert pairs.count() < most_pairs


def test_default_schedule_includes_lunch_and_cafe_break(make):
    slots = schedules.explode_slots(
        schedules.build_schedules(
            schedules.validate_requests(make("plan_requests", [make_plan_request(1)]))
        )
    )
    assert collect_sorted_tuples(slots, "start_time", "end_time", "slot_kind") == [
        ("10:00", "11:30", "outdoor"),
        ("11:50", "12:50", "lunch"),
        ("13:10", "14:40", "outdoor"),
        ("15:00", "15:45", "cafe"),
        ("16:05", "17:00", "outdoor"),
    ]


def test_build_plans_is_idempotent_and_reports_failures(spark, make, output):
    requests = [
        make_plan_request(1, end_time="15:00", wishes="park 1"),
        make_plan_request(2, end_time="11:00", wishes="zoo, pier"),
        make_plan_request(3, category="sleep"),
        make_plan_request(4, latitude=None, area="Nowhere"),
    ]
    places = make(
        "places",
        [
            place(1, "park"),
            place(2, "park", 35.001),
            place(3, "area", display_name="Ashby"),
        ],
    )
    for _ in range(2):
        stops = planning.build_plans(make("plan_requests", requests), places, output)
    assert collect_sorted_tuples(
        stops, "request_id", "slot_no", "slot_kind", "spot_name"
    ) == [
        (1, 1, "wish", "park 1"),
        (1, 2, "lunch", "nearby restaurant"),
        (1, 3, "outdoor", "park 2"),
        (2, 1, "wish", "nearby zoo"),
    ]
    unplanned = Table(spark, f"{output}/unplanned_requests").read()
    assert collect_sorted_tuples(unplanned, "request_id", "reason") == [
        (3, "bad_category"),
        (4, "area_not_found"),
    ]
    assert collect_sorted_tuples(
        Table(spark, f"{output}/unplaced_wishes").read(), "request_id", "wish"
    ) == [(2, "pier")]

    plan_lines = read_log_files(
        spark, [commit.path for commit in Table(spark, f"{output}/plans").commits()]
    )
    latest_plans = shared_plans.latest(shared_plans.parse(plan_lines)).filter(
        F.isnotnull("created_at")
    )
    assert collect_sorted_tuples(latest_plans, "writes", "area") == [(1, "Ashby")] * 2


@pytest.mark.parametrize("comparisons_per_tile", [spots.COMPARISONS_PER_TILE, 4])
def test_wish_matching_excludes_distant_places(make, monkeypatch, comparisons_per_tile):
    monkeypatch.setattr(spots, "COMPARISONS_PER_TILE", comparisons_per_tile)
    nearby = [place(i, "park", 35.1, 135.1) for i in range(9)] + [
        place(20, "cafe", 35.1, 135.1, name="Old park view")
    ]
    distant = [
        place(100 + i, "park", 50.0 + i, 10.0, name="Old park") for i in range(20)
    ]
    search_area = {"latitude": 35.1, "longitude": 135.1, "radius_m": 5000}
    wish_rows = [
        {"wish": wish, **search_area} for wish in ("park", "park", "Old", "zoo")
    ]
    wishes = make(
        "wish string, latitude double, longitude double, radius_m int", wish_rows
    )
    pairs = spots.match_spots_to_wishes(
        wishes, make("places", nearby + distant).withColumnRenamed("name", "spot_name")
    )
    assert collect_sorted_tuples(pairs, "wish", "place_id") == [
        ("Old", 20),
        *(("park", i) for i in [*range(9), 20]),
    ]
