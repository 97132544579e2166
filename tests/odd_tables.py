"""Edge-case input rows with ties, boundary values, nulls and duplicates. All malformed text is synthetic."""

import json
from datetime import date, timedelta
from random import Random

from rows import (
    CSV_HEADER,
    MILD_WEATHER,
    make_access_record,
    cities,
    make_csv_lines,
    day,
    hours,
    make_log_lines,
    place,
    make_plan_request,
    run,
    make_daily_series,
)

from fairday.config import CATEGORIES, MEASURES, PROBABILITY_COLUMNS

EDGE_CASE_CITIES = (
    " padded ",
    'comma, "quote"',
    "",
    "*",
    "😀 bay",
    "ｚ field",
    "two\nlines",
    "back\\slash",
)


def _make_daily_weather_rows(rng: Random) -> list[dict]:
    rows = make_daily_series("Short", date(2024, 12, 30), [1, 2]) + make_daily_series(
        "Late", date(2025, 1, 1), range(40)
    )
    rows += make_daily_series("Flat", date(2024, 11, 1), [5] * 100) + make_daily_series(
        "Unlisted", date(2018, 12, 25), range(12)
    )
    rows += make_daily_series("Done", date(2019, 1, 1), [7] * 2083) + make_daily_series(
        "Nearly", date(2019, 1, 1), [7] * 2082
    )
    for city in ("Ashby", *EDGE_CASE_CITIES):
        for offset in rng.sample(range(1500), 250):
            weather = {
                "temperature": rng.randint(-100, 380) / 10,
                "rain_probability": rng.choice([0, 0, 0, 10, 50, 100]),
                "wind_speed": rng.randint(0, 120) / 10,
                "humidity": rng.randint(20, 100),
            }
            targets = {
                "label": rng.choice([*CATEGORIES, "other"]),
                "comfort_score": rng.choice([0.0, 40.0, 80.0]),
            }
            rows.append(
                day(
                    city,
                    date(2021, 8, 22) + timedelta(days=offset),
                    **weather,
                    **targets,
                )
            )
    return rows


def _make_hourly_weather_rows() -> list[dict]:
    def may_date(day_of_month: int) -> date:
        return date(2024, 5, day_of_month)

    rows = (
        hours(1, may_date(1)) * 2
        + hours(2, may_date(1), temperature=21.0)
        + hours(3, may_date(1), at=range(9, 18))
    )
    rows += hours(
        4,
        may_date(2),
        temperature=[0.1] * 5 + [0.2] * 5,
        wind_speed=[0.2] * 5 + [0.3] * 5,
        humidity=50.5,
    )
    rows += hours(
        5, may_date(3), temperature=[-0.1] * 5 + [0.0] * 5, humidity=[51.5] + [None] * 9
    )
    rows += hours(6, may_date(4), precipitation=[0.1, 0.0, None, 5.0, -999.0] * 2)
    rows += hours(7, may_date(5), temperature=[None] + [20.0] * 9) + hours(
        8, may_date(6), wind_speed=None
    )
    rows += hours(9, may_date(7), temperature=[-999.0] + [20.0] * 9) + hours(
        10, may_date(8), at=[0, 8, 19, 23]
    )
    rows += hours(
        11, may_date(9), temperature=[50.0] * 5 + [50.1] * 5, humidity=100.5
    ) + hours(12, may_date(10), humidity=1e12)
    boundary_dates = [
        date(2018, 12, 31),
        date(2019, 1, 1),
        date(2024, 12, 31),
        date(2025, 9, 23),
        date(2025, 9, 24),
    ]
    for fetch_id, city in enumerate(
        (*EDGE_CASE_CITIES, "Ashby ", "Unlisted", "Done", "Nearly"), start=20
    ):
        for boundary_date in boundary_dates:
            rows += hours(fetch_id, boundary_date, city, at=range(24))
    return rows


def _make_dataset_lines() -> list[dict]:
    valid_line = "Ashby,2024-05-01,1,2,3,4"
    numbers = [
        "1e1",
        " 5 ",
        "+.5",
        "5.",
        "NaN",
        "inf",
        "1e999",
        "0x10",
        "1d",
        "１",
        " ",
        "",
        "-40",
        "-40.1",
        "50.01",
    ]
    dates = [
        "2023-02-29",
        "2024-2-1",
        "0000-01-01",
        " 2024-01-01",
        "2024-01-01T00:00",
        "1969-12-31",
        "0001-01-01",
    ]
    return [
        *make_csv_lines(1, "", "   "),
        *make_csv_lines(2, CSV_HEADER),
        *make_csv_lines(3, "date,temperature", "2024-01-01,1", "2024-01-01,x"),
        *make_csv_lines(
            4,
            " ",
            CSV_HEADER,
            "",
            valid_line,
            valid_line,
            "Ashby,2024-05-03,1,2,3,4",
            "Ashby",
            ",,,,,",
            "\t",
        ),
        *make_csv_lines(
            5,
            CSV_HEADER,
            *(f"City {i},2024-05-01,{text},0,0,0" for i, text in enumerate(numbers)),
        ),
        *make_csv_lines(6, CSV_HEADER, *(f"Ashby,{text},1,2,3,4" for text in dates)),
        *make_csv_lines(
            7,
            'note,humidity,"city",date,city,wind_speed,temperature,rain_probability',
            '"'
            + 'a, ""b"", ' * 5000
            + '",4,"comma, ""quote""",2024-05-01,x,3,"1",2,surplus',
            ",100, padded ,2024-05-03,,60,50,100",
            ",0,Ashby,2024-05-01,,0,-40,0",
            ",0,Ashby,2024-09-01,,0,-40,0",
        ),
        *make_csv_lines(
            8, " city,Date," + CSV_HEADER.removeprefix("city,date,"), valid_line
        ),
    ]


def _make_evaluation_rows(rng: Random) -> list[dict]:
    probabilities = [
        (0.7, 0.2, 0.1),
        (0.4, 0.4, 0.2),
        (0.2, 0.4, 0.4),
        (0.0, 0.0, 0.0),
        (0.0, 1.0, 0.0),
        (0.1, 0.2, 0.3),
    ]
    probabilities.append((None, 0.5, 0.5))

    def make_forecast() -> dict:
        values = [None, -50.0, 0.25, 0.35, 1.15, 2.675, 10.0, 120.0]
        quantiles = {
            name: rng.choice(values) for name in ("actual", "q10", "q50", "q90")
        }
        return {"measure": rng.choice([*MEASURES, "fog", None]), **quantiles}

    rows = [
        {
            "row_id": row_id,
            "model_version": rng.choice(["v1", "v2"]),
            "city": rng.choice(EDGE_CASE_CITIES[:6]),
            "obs_date": date(2024, rng.randint(1, 12), 1),
            "label": rng.choice([*CATEGORIES, *CATEGORIES, "Indoor", None]),
            **dict(zip(PROBABILITY_COLUMNS, rng.choice(probabilities), strict=True)),
            "rival_category": rng.choice([*CATEGORIES, "other", None]),
            "comfort_score": rng.choice(
                [None, -1.0, 0.0, 40.0, 59.4, 80.0, 100.0, 101.0]
            ),
            "predicted_score": rng.choice([None, -5.0, 45.0, 64.4, 110.0]),
            "forecasts": rng.choice(
                [None, [], [make_forecast(), None, make_forecast(), make_forecast()]]
            ),
        }
        for row_id in range(900)
    ]
    correct_prediction = {
        "label": "indoor",
        "proba_indoor": 1.0,
        "proba_outdoor": 0.0,
        "proba_relax": 0.0,
    }
    constant_fields = {
        "model_version": "constant",
        "obs_date": date(2024, 12, 1),
        "comfort_score": 0.1,
        "predicted_score": 3.0,
    }
    return rows + [
        {
            "row_id": 1000 + i,
            "city": EDGE_CASE_CITIES[i % 8],
            **correct_prediction,
            **constant_fields,
        }
        for i in range(240)
    ]


def _make_model_run_rows() -> list[dict]:
    return [
        run(
            1,
            "category-classifier",
            '{"test_accuracy": 0.8, "by": {"a": 1, "b": "2", "c": {"d": 3}}}',
        ),
        run(2, "category-classifier", '{"test_accuracy": 0.'),
        run(
            3,
            "category-classifier",
            '{"test_accuracy": 1, "holdout_accuracy": "0.9", "by": {"a": 2e0}}',
            "bb",
        ),
        run(
            4,
            "comfort-regressor",
            '{"test_mae": 4.5, "flag": true, "list": [1], "none": null}',
            None,
        ),
        run(5, "comfort-regressor", '{"test_mae": 4.4}'),
        run(6, "comfort-regressor", None),
        run(7, "Comfort-Regressor", "[1, 2]"),
        run(8, "weather-type-clustering", '{"n_clusters": 4}{"silhouette": 0.2}'),
    ]


def _make_prediction_log_rows(rng: Random) -> list[dict]:
    def make_weather() -> dict:
        values = {measure: rng.randint(0, 900) / 10 for measure in MEASURES}
        return values | rng.choice(
            [{}] * 9 + [{"humidity": "50"}, {"temperature": True}, {"wind_speed": None}]
        )

    timestamps = [
        "2025-01-31T23:30:00-01:00",
        "2025-02-01T05:00:00+09:00",
        "2025-03-05T00:00:00.25Z",
        "2025-03-05T00:00:00",
        7,
    ]
    entries = [
        {
            "at": rng.choice(timestamps),
            "kind": rng.choice(
                ["predict", "web_predict", "forecast", "web_forecast", "week", "", 5]
            ),
            "input": rng.choice(
                [
                    make_weather(),
                    make_weather(),
                    {},
                    None,
                    [1],
                    {"other": 1},
                    json.dumps(MILD_WEATHER),
                ]
            ),
            "weather": make_weather(),
            "city": rng.choice([*EDGE_CASE_CITIES, "Late", "late", 12, None]),
            "target_date": rng.choice(
                ["2025-01-05", "2025-02-02", "2025-02-30", "2025-1-5"]
            ),
            "category": rng.choice([*CATEGORIES, "", "other", None, 1]),
            "confidence": rng.choice([0.5, 1, "0.7", None, False]),
            "count": rng.choice([3, 3.0, "3", -1]),
            "days": rng.choice([7, True, None]),
        }
        for _ in range(900)
    ]
    valid_json = json.dumps(entries[0])
    return make_log_lines(
        *entries,
        "",
        "  ",
        "null",
        "[]",
        "{}",
        valid_json[:40],
        valid_json + valid_json,
        valid_json + " x",
        f" {valid_json}\r",
    )


def _make_access_log_rows(rng: Random) -> list[dict]:
    query_strings = [
        "",
        "?",
        "?refresh=1",
        "?a=b&refresh=1",
        "?refresh&refresh=1",
        "?refresh=10",
        "?xrefresh=1",
        "?a?refresh=1",
    ]
    paths = [
        "/api/health?x",
        "/api/week",
        "/api/share/",
        "/api/share/a/b",
        "/share/aa?x=/",
        "/api/share/AA",
        "/share/bb",
    ]
    paths += ["/share/", "/api", "/api/compare/", "/x?/api/week"]
    rows = [
        make_access_record(
            i,
            "/api/compare" + rng.choice(query_strings),
            rng.choice([0, 0.5, 59.999999, 60]),
        )
        for i in range(120)
    ]
    for i in range(120, 900):
        overrides = {
            "status": rng.choice([200, 399, 400, 429, 500]),
            "remote_addr": rng.choice([None, "", "::1"]),
        }
        rows.append(
            make_access_record(
                i,
                rng.choice(paths),
                rng.choice([0, 1.000001, 61]),
                duration_ms=None,
                **overrides,
            )
        )
    return rows + rows[::7]


def _make_shared_plan_rows() -> list[dict]:
    valid_plan = {
        "id": "aa",
        "created_at": "2025-05-01T00:00:00+09:00",
        "category": "relax",
        "area": "東",
        "plan_markdown": "a\nb",
    }
    return make_log_lines(
        valid_plan,
        valid_plan,
        {"id": "aa", "created_at": "soon", "area": 5},
        '{"id": "aa", "ar',
        "",
        {"id": ""},
        {"id": 7},
    )


_CENTRES = [
    (35.0, 135.0),
    (0.0, 0.0),
    (-33.25, -70.5),
    (10.0, 179.99),
    (10.0, -179.99),
    (89.97, 20.0),
]


def _random_nearby_coordinates(rng: Random, max_offset_degrees: float) -> dict:
    latitude, longitude = (
        value + rng.randint(-20, 20) * max_offset_degrees / 20
        for value in rng.choice(_CENTRES)
    )
    return {"latitude": min(latitude, 90.0), "longitude": (longitude + 180) % 360 - 180}


def _make_place_rows(rng: Random) -> list[dict]:
    kinds = [
        "area",
        "park",
        "shrine",
        "aquarium",
        "gallery",
        "cafe",
        "hot_spring",
        "restaurant",
        "ramen",
    ]
    names = [
        None,
        "",
        "Mill",
        "Old Mill",
        "100% (cafe)",
        "a.c",
        "😀😀 Hall",
        "The Very Long Gallery of the Very Long Hall",
    ]
    return [
        place(
            place_id,
            rng.choice(kinds),
            **_random_nearby_coordinates(rng, 0.1),
            provider=rng.choice(["primary", "secondary", "secondary", "other"]),
            name=rng.choice(names),
            display_name=rng.choice(
                [None, "", ",", "Solo", "　Ward , Town,Land", ",Town"]
            ),
            address=rng.choice(
                [
                    None,
                    {"province": "", "state": "S", "town": "T"},
                    {"county": "C"},
                    {"city": ""},
                ]
            ),
        )
        for place_id in range(700)
    ]


def _make_plan_request_rows(rng: Random) -> list[dict]:
    wishes = [
        None,
        "",
        " , ",
        "Mill",
        "mill/Old Mill、%",
        "a.c，abc／😀\r\ncafe,park",
        "Very Long Gallery of the Very,area",
    ]
    wishes.append("Very Long Gallery of nothing, Very Long")
    return [
        make_plan_request(
            request_id,
            category=rng.choice([*CATEGORIES * 5, None, "Relax"]),
            area=rng.choice([None, "　", "　Mill ", "Old Mill", "a.c", "Nowhere"]),
            **_random_nearby_coordinates(rng, 0.08)
            | rng.choice([{}, {}, {}, {"latitude": None}, {"longitude": None}]),
            start_time=rng.choice(
                [
                    None,
                    "0:00",
                    "9:40",
                    "11:29",
                    "11:30",
                    "13:30",
                    "13:31",
                    "16:15",
                    "16:16",
                    "9:0",
                ]
            ),
            end_time=rng.choice(
                [None, None, None, "13:30", "99:99", "23:00", "17:00\n", "１７:００"]
            ),
            radius_km=rng.choice(
                [None, None, 1.0, 1.001, 8.2, 8.2, 20.0, 20.0, 20.01, 0.0]
            ),
            wishes=rng.choice(wishes),
        )
        for request_id in range(500)
    ]


def _offset_ids(rows: list[dict], id_column: str) -> list[dict]:
    """Offset the IDs above all existing IDs so that reports on the latest records include these rows."""
    return [{**row, id_column: row[id_column] + 10**15} for row in rows]


def make_edge_case_rows() -> dict[str, list[dict]]:
    rng = Random(7)
    return {
        "cities": cities(
            "Ashby",
            "Short",
            "Late",
            "Flat",
            "Done",
            "Nearly",
            "Empty",
            *EDGE_CASE_CITIES,
        ),
        "hourly_weather": _make_hourly_weather_rows(),
        "daily_weather": _make_daily_weather_rows(rng),
        "dataset_lines": _make_dataset_lines(),
        "evaluation_rows": _make_evaluation_rows(rng),
        "model_runs": _offset_ids(_make_model_run_rows(), "run_id"),
        "prediction_log": _offset_ids(_make_prediction_log_rows(rng), "line_id"),
        "access_log": _make_access_log_rows(rng),
        "places": _make_place_rows(rng),
        "plan_requests": _make_plan_request_rows(rng),
        "shared_plans": _make_shared_plan_rows(),
    }
