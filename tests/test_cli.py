from pathlib import Path

import pytest

from fairday.cli import main
from fairday.plans import catalog


@pytest.fixture
def fairday(spark, tables, output, capsys):
    """Yield a function that runs a CLI command in the test Spark session and returns its stdout and stderr."""
    original_time_zone = spark.conf.get("spark.sql.session.timeZone")

    def run_command(*args: str, status: int = 0) -> str:
        assert main([*args, "--tables", tables, "--output", output]) == status
        return "".join(capsys.readouterr())

    yield run_command
    spark.conf.set("spark.sql.session.timeZone", original_time_zone)


def test_end_to_end_from_hourly_weather_to_city_ranking(fairday, output):
    dataset_paths = f"{output}/training", f"{output}/holdout"
    assert "train it first" in fairday("rank-cities", status=1)
    fairday("build-datasets")
    fairday("resume-build")
    fairday("train", "--quick", "--days", *dataset_paths)
    assert fairday("models").count("|v1 ") == 4
    assert "|ok " in fairday("rank-cities")
    assert "overall_status" in fairday("drift", *dataset_paths)
    assert "divergence" in fairday("show", "prediction_drift_report")


def test_unknown_city_exits_with_error(fairday):
    assert "not listed: Atlantis" in fairday(
        "forecast-week", "--cities", "Atlantis", status=1
    )


def test_query_result_can_be_saved(fairday):
    assert fairday("query", "confusion_matrix", "--save", "csv") == fairday(
        "show", "confusion_matrix"
    )


def test_accepts_text_files_instead_of_input_table(fairday, tmp_path):
    (tmp_path / "delivery.csv").write_text("city,date\nAshby,2024-02-30\n")
    assert "bad_date" in fairday(
        "validate-files", "--files", str(tmp_path / "delivery.csv")
    )


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "QUERIES.md").read_text()
    assert [
        name
        for name, query in catalog.get_queries().items()
        if f"`{name}` | {query.__doc__}" not in query_docs
    ] == []
