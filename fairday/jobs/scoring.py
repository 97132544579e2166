"""Jobs that score stored daily data and prediction requests with the saved models."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairday.config import DAY_KEY, MEASURES, PROBABILITY_COLUMNS
from fairday.models.recommender import Recommender
from fairday.models.store import ModelStore
from fairday.operators import predict_requests
from fairday.session import run_concurrently, stored
from fairday.sources.commits import Table


def score_days(days: DataFrame, store: ModelStore, output_dir: str) -> DataFrame:
    """Write a recommendation, a comfort score and a weather type for every day, and return them."""
    scored = Recommender.load(store).score(days)
    table = Table(days.sparkSession, f"{output_dir}/scored_days")
    table.replace(
        scored.select(
            *DAY_KEY,
            *PROBABILITY_COLUMNS,
            "category",
            "confidence",
            "predicted_score",
            "weather_type",
        )
    )
    return table.read()


def answer_requests(
    requests: DataFrame, store: ModelStore, output_dir: str
) -> DataFrame:
    """Score and log requests that have no stored response yet, and return all responses.

    Invalid requests are written to ``rejected_requests``.
    """
    spark = requests.sparkSession
    recommender = Recommender.load(store)
    answers_table = Table(spark, f"{output_dir}/answers")
    rejected_table = Table(spark, f"{output_dir}/rejected_requests")
    new_requests = answers_table.unseen(requests, "request_id")
    # Materialize first: concurrent jobs populating the same cache block each other or parse the requests twice.
    with stored(
        predict_requests.clean_requests(new_requests, recommender.training_ranges)
    ) as cleaned:
        is_valid = F.col("error").isNull()
        responses = recommender.answer(cleaned.filter(is_valid))
        invalid_requests = cleaned.filter(~is_valid).select(
            "request_id", "received_at", "path", "error"
        )
        run_concurrently(
            spark,
            [
                partial(answers_table.append, responses),
                partial(rejected_table.append_unseen, invalid_requests, "request_id"),
            ],
        )
    log_answers(answers_table, f"{output_dir}/request_log")
    return answers_table.read().select(
        "request_id",
        "day_index",
        *MEASURES,
        (F.array_size("clipped") + F.array_size("outside_training")).alias(
            "warning_count"
        ),
        "probabilities",
        "category",
        "confidence",
        "predicted_score",
        "weather_type",
        "weather_type_name",
        "model_versions",
    )


def log_answers(answers_table: Table, path: str) -> None:
    """Append newly committed responses to a JSON Lines log exactly once, even after an interrupted run."""
    log_table = Table(answers_table.spark, path, "text")
    first_commit = log_table.next_number()
    last_commit = answers_table.newest().number
    if first_commit <= last_commit:
        log_table.append(
            predict_requests.log_records(answers_table.read(since=first_commit)),
            last_commit,
        )
