import math
from datetime import date, datetime
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from rows import MILD_WEATHER

from fairday.config import MEASURES
from fairday.functions import dates, geo, numeric, rules, statistics, text


@pytest.fixture
def apply(make):
    """Return a helper that evaluates a column function on each row of arguments."""

    def evaluate(column_fn, data_type: str, arguments) -> list:
        rows = [
            argument if isinstance(argument, tuple) else (argument,)
            for argument in arguments
        ]
        columns = [f"c{i}" for i in range(len(rows[0]))]
        df = make(
            ", ".join(f"{name} {data_type}" for name in columns),
            [dict(zip(columns, row, strict=True)) for row in rows],
        )
        return [row[0] for row in df.select(column_fn(*map(F.col, columns))).collect()]

    return evaluate


def test_clip_preserves_null(apply):
    assert apply(
        lambda value: numeric.clip(value, (0.0, 1.0)), "double", [-1.0, 0.5, 2.0, None]
    ) == [0.0, 0.5, 1.0, None]


def test_argmax_name_returns_first_option_on_tie(apply):
    assert apply(
        lambda a, b: numeric.argmax_name({"a": a, "b": b}), "int", [(1, 1), (1, 2)]
    ) == ["a", "b"]


def test_parse_instant_requires_utc_offset(apply):
    valid = [
        "2025-03-01T09:00:00+09:00",
        "2025-03-01T00:00Z",
        "2025-03-01T09:00+0900",
        "2025-02-28T23:00:00.000-01",
    ]
    invalid = [
        "2025-03-01T00:00:00",
        "2025-03-01",
        "2025-02-30T00:00:00Z",
        "2025-03-01T00:00:00Z\n",
        "now",
        None,
    ]
    midnight = int(datetime.fromisoformat("2025-03-01T00:00Z").timestamp())
    seconds = apply(
        lambda value: F.unix_seconds(text.parse_instant(value)),
        "string",
        valid + invalid,
    )
    assert seconds == [midnight] * len(valid) + [None] * len(invalid)


def test_csv_parsing_handles_quoted_fields(apply):
    lines = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b","""",""': ["a,b", '"', ""],
        'a"b,"open, end': ['a"b', "open, end"],
    }
    assert apply(
        lambda line: F.transform(text.split_csv_line(line), text.csv_unquote),
        "string",
        lines,
    ) == list(lines.values())


def test_seasons(apply):
    seasons = apply(
        dates.season, "date", [date(2024, month, 1) for month in range(1, 13)]
    )
    assert seasons == ["winter"] * 2 + ["spring"] * 3 + ["summer"] * 3 + [
        "autumn"
    ] * 3 + ["winter"]


def test_parses_and_formats_clock_times(apply):
    assert apply(
        lambda t: dates.format_clock_minutes(dates.parse_clock_minutes(t)),
        "string",
        ["9:05", "99:99"],
    ) == ["09:05", "100:39"]


def test_great_circle_distance(apply):
    distances = apply(
        geo.great_circle_m,
        "double",
        [(0.0, 0.0, 0.0, 180.0), (0.0, 179.5, 0.0, -179.5), (1.0, 1.0, 1.0, 1.0)],
    )
    assert distances == pytest.approx(
        [math.pi * geo.EARTH_RADIUS_M, math.radians(geo.EARTH_RADIUS_M), 0]
    )


def test_sign_test_matches_exact_binomial_p_value(apply):
    counts = [(a, b) for a in range(0, 45, 4) for b in range(0, 25, 3)] + [
        (1, 2),
        (1500, 1700),
        (3, 900),
    ]
    expected = [
        min(
            1,
            Fraction(
                2 * sum(math.comb(a + b, k) for k in range(min(a, b) + 1)), 2 ** (a + b)
            ),
        )
        for a, b in counts
    ]
    assert apply(statistics.sign_test_p_value, "bigint", counts) == pytest.approx(
        list(map(float, expected)), rel=1e-11, abs=0
    )


def test_sign_test_with_large_counts(apply):
    two_sigma_p, underflow_p = apply(
        statistics.sign_test_p_value,
        "bigint",
        [(5_000_100_000, 4_999_900_000), (0, 2000)],
    )
    assert two_sigma_p == pytest.approx(
        math.erfc((100_000 - 0.5) / 50_000 / math.sqrt(2)), rel=1e-8
    )
    assert underflow_p == 0


def test_ks_p_value_at_five_percent_critical_value(apply):
    p_values = apply(
        statistics.ks_p_value, "double", [(0.13581, 200.0, 200.0), (0.0, 5.0, 5.0)]
    )
    assert p_values == pytest.approx([0.05, 1.0], abs=1e-5)


def test_describe_weather_at_boundary_values(make):
    descriptions = {
        (7.9, 60, 6, 78): "cold, rainy, humid, windy",
        (8, 25, 5.9, 55): "chilly, showery, dry",
        (16, 12, 0, 60): "mild, cloudy",
        (26, 11.9, 0, 77.9): "hot, clear",
        (29, 0, 0, 55.1): "very hot, clear",
    }
    centres = make(
        ", ".join(f"{m} double" for m in MILD_WEATHER),
        [dict(zip(MEASURES, centre, strict=True)) for centre in descriptions],
    )
    assert [
        row[0] for row in centres.select(rules.describe_weather()).collect()
    ] == list(descriptions.values())
