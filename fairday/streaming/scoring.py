"""Streaming job that scores incoming prediction requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairday.config import MEASURES
from fairday.jobs.scoring import log_answers
from fairday.models.recommender import Recommender
from fairday.models.store import ModelStore
from fairday.operators import predict_requests
from fairday.session import cached
from fairday.sources.commits import Table
from fairday.streaming.base import StreamJob

_RESULT_COLUMNS = (
    "request_id",
    "day_index",
    "error",
    *MEASURES,
    "category",
    "confidence",
    "predicted_score",
)


class RequestScoring(StreamJob):
    """Score requests and write one log record per request.

    An invalid request produces an error row instead of failing the stream.
    """

    source = "predict_requests"

    def __init__(self, spark: SparkSession, output: str, store: ModelStore):
        super().__init__(spark, output)
        self._recommender = Recommender.load(store)
        self._answers = Table(spark, f"{output}/answers")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(
            predict_requests.clean_requests(batch, self._recommender.training_ranges)
        ) as cleaned:
            is_valid = F.col("error").isNull()
            scored = self._recommender.answer(cleaned.filter(is_valid))
            self._answers.append(
                scored.unionByName(cleaned.filter(~is_valid), allowMissingColumns=True),
                batch_id,
            )
        log_answers(self._answers, f"{self.output}/request_log")

    def result(self) -> DataFrame:
        return self._answers.read().select(*_RESULT_COLUMNS)
