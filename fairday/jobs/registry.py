"""The append-only registry of training runs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairday.operators import registry
from fairday.sources.commits import Table


class Registry:
    """Stores training runs using the ``model_runs`` schema plus a per-model ``version_no``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self._table = Table(spark, f"{base_dir}/registry")

    def record(self, runs: DataFrame) -> None:
        """Append runs that are not yet recorded, continuing from the stored version numbers."""
        existing_runs = self._table.read() if self._table.exists() else None
        self._table.append(
            registry.with_versions(self._table.unseen(runs, "run_id"), existing_runs)
        )

    def last_numbers(self, model_names: Sequence[str]) -> tuple[int, dict[str, int]]:
        """Return the highest ``run_id`` and each given model's highest ``version_no``, defaulting to zero."""
        if not self._table.exists():
            return 0, dict.fromkeys(model_names, 0)
        version_columns = (
            F.when(F.col("model_name") == name, F.col("version_no"))
            for name in model_names
        )
        max_run_id, *max_versions = (
            self.runs()
            .agg(
                *(
                    F.zeroifnull(F.max(column))
                    for column in ("run_id", *version_columns)
                )
            )
            .first()
        )
        return max_run_id, dict(zip(model_names, max_versions, strict=True))

    def record_numbered(self, runs: DataFrame) -> None:
        """Append runs whose IDs and versions were already assigned based on :meth:`last_numbers`."""
        self._table.append(runs)

    def runs(self) -> DataFrame:
        return self._table.read()

    def listing(self) -> DataFrame:
        return registry.listing(self.runs())

    def latest(self) -> DataFrame:
        return registry.latest_runs(self.runs())

    def history(self, model_name: str) -> DataFrame:
        """Return the runs of the given model, newest first."""
        return registry.listing(
            self.runs().filter(F.col("model_name") == model_name)
        ).orderBy(F.desc("run_id"))
