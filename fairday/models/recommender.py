"""Combined scoring with the saved classifier, comfort regressor and weather type model."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairday.config import CATEGORIES, PROBABILITY_COLUMNS, Bounds
from fairday.functions.numeric import round_double
from fairday.models.classifier import Classifier
from fairday.models.regressor import Regressor
from fairday.models.store import ModelStore, Saved
from fairday.models.weather_types import WeatherTypes
from fairday.session import run_concurrently


@dataclass(frozen=True)
class Recommender:
    """Applies the saved models. Only the classifier is required; a missing model's output columns are null."""

    category: Saved[Classifier]
    comfort: Saved[Regressor] | None
    weather_type: Saved[WeatherTypes] | None

    @classmethod
    def load(cls, store: ModelStore) -> "Recommender":
        optional_loaders = (
            partial(store.load_if_saved, model_class)
            for model_class in (Regressor, WeatherTypes)
        )
        return cls(
            *run_concurrently(
                store.spark, [partial(store.load, Classifier), *optional_loaders]
            )
        )

    @property
    def training_ranges(self) -> dict[str, Bounds]:
        return self.category.manifest["training_ranges"]

    @property
    def versions(self) -> dict[str, str]:
        return {
            role: saved_model.version
            for role, saved_model in vars(self).items()
            if saved_model
        }

    def score(self, df: DataFrame) -> DataFrame:
        """Add probabilities, ``category``, ``confidence``, ``predicted_score`` and the weather type."""
        self.category.require_features(df.columns)
        scored_df = self.category.model.score(df)
        if self.comfort:
            scored_df = self.comfort.model.score(scored_df)
        if self.weather_type:
            scored_df = self.weather_type.model.assign(scored_df).drop("distance")
        optional_columns = {
            "predicted_score": "double",
            "weather_type": "int",
            "weather_type_name": "string",
        }
        return scored_df.withColumns(
            {
                name: F.lit(None).cast(dtype)
                for name, dtype in optional_columns.items()
                if name not in scored_df.columns
            }
        )

    def answer(self, df: DataFrame) -> DataFrame:
        """Return :meth:`score` formatted for callers: rounded, with ``probabilities`` and ``model_versions`` added."""
        probabilities = F.array(
            *(round_double(F.col(name), 4) for name in PROBABILITY_COLUMNS)
        )
        return self.score(df).withColumns(
            {
                "probabilities": F.map_from_arrays(
                    F.lit(list(CATEGORIES)), probabilities
                ),
                "confidence": round_double(F.col("confidence"), 4),
                "predicted_score": round_double(F.col("predicted_score"), 1),
                "model_versions": F.map_from_arrays(
                    F.lit(list(self.versions)), F.lit(list(self.versions.values()))
                ),
            }
        )
