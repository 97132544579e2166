"""Row builders for the input tables. All names, addresses and text are synthetic."""

import json
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame

NOON = datetime(2025, 3, 1, 12, tzinfo=UTC)
MILD_WEATHER = {
    "temperature": 22.0,
    "rain_probability": 0,
    "wind_speed": 2.0,
    "humidity": 50,
}
CSV_HEADER = "city,date,temperature,rain_probability,wind_speed,humidity"


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted by those columns."""
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


def day(city: str = "Ashby", obs_date: date = date(2024, 5, 1), **values) -> dict:
    return {
        "city": city,
        "obs_date": obs_date,
        **MILD_WEATHER,
        "label": "outdoor",
        "comfort_score": 90.0,
        **values,
    }


def make_daily_series(city: str, start_date: date, temperatures) -> list[dict]:
    return [
        day(city, start_date + timedelta(days=i), temperature=float(value))
        for i, value in enumerate(temperatures)
    ]


def hours(
    fetch_id: int,
    obs_date: date = date(2024, 5, 1),
    city: str = "Ashby",
    at=range(9, 19),
    **values,
) -> list[dict]:
    """Build the hourly weather rows for one fetched day. Each value is a scalar or a list with one entry per hour."""
    values = {
        "temperature": 20.0,
        "humidity": 50.0,
        "wind_speed": 2.0,
        "precipitation": 0.0,
        **values,
    }
    return [
        {
            "fetch_id": fetch_id,
            "fetched_at": NOON,
            "city": city,
            "obs_time": datetime.combine(obs_date, time(hour)),
            **{
                name: value[i] if isinstance(value, list) else value
                for name, value in values.items()
            },
        }
        for i, hour in enumerate(at)
    ]


def cities(*names: str) -> list[dict]:
    return [
        {"city": name, "list_no": i, "latitude": 35.0, "longitude": 135.0}
        for i, name in enumerate(names)
    ]


def make_csv_lines(file_id: int, *lines: str) -> list[dict]:
    return [
        {"file_id": file_id, "line_no": 3000 * i, "line": line}
        for i, line in enumerate(lines)
    ]


def make_log_lines(*entries: dict | str, first_id: int = 1) -> list[dict]:
    lines = (
        entry if isinstance(entry, str) else json.dumps(entry) for entry in entries
    )
    return [
        {"line_id": i, "line": line} for i, line in enumerate(lines, start=first_id)
    ]


def make_predict_request(request_id: int, body, batch: bool = False) -> dict:
    serialized_body = (
        body if body is None or isinstance(body, str) else json.dumps(body)
    )
    return {
        "request_id": request_id,
        "received_at": NOON,
        "path": "/api/predict" + "/batch" * batch,
        "body": serialized_body,
    }


def make_access_record(number: int, path: str, seconds: float = 0.0, **values) -> dict:
    record = {
        "method": "GET",
        "path": path,
        "status": 200,
        "duration_ms": 1.0,
        "remote_addr": "192.0.2.1",
    }
    return {
        "request_id": f"call-{number:05d}",
        "logged_at": NOON + timedelta(seconds=seconds),
        **record,
        **values,
    }


def place(
    place_id: int, kind: str, latitude: float = 35.0, longitude: float = 135.0, **values
) -> dict:
    coordinates = {"latitude": latitude, "longitude": longitude}
    return {
        "place_id": place_id,
        "provider": "primary",
        "kind": kind,
        "name": f"{kind} {place_id}",
        **coordinates,
        **values,
    }


def make_plan_request(request_id: int, **values) -> dict:
    coordinates = {"latitude": 35.0, "longitude": 135.0}
    return {
        "request_id": request_id,
        "received_at": NOON,
        "category": "outdoor",
        **coordinates,
        **values,
    }


def run(
    run_id: int, model_name: str, metrics: str | None = "{}", sha256: str | None = "aa"
) -> dict:
    metadata = {
        "artifact": f"models/{run_id}",
        "task": "test",
        "created_at": NOON - timedelta(days=run_id),
    }
    return {
        "run_id": run_id,
        "model_name": model_name,
        **metadata,
        "dataset": {"sha256": sha256},
        "metrics": metrics,
    }
