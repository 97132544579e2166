"""Saved models, each version with its manifest, its model card and its report tables."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import Any, ClassVar, Generic, Protocol, Self, TypeVar

from pyspark.ml import Model, classification, regression
from pyspark.sql import DataFrame, SparkSession

from fairday.session import run_concurrently
from fairday.sources.commits import CommitFolder
from fairday.sources.files import Folder

_MANIFEST_FILE = "manifest.json"
_MODEL_CARD_FILE = "card.json"
_COMPONENT_FILE = "member.json"


class ModelNotFoundError(FileNotFoundError):
    """No version of the model has been saved."""


class FeatureMismatchError(ValueError):
    """The features differ in name or order from those that a model was trained with."""


class Storable(Protocol):
    """What the store needs of a model. ``save`` writes the large parts and returns the rest."""

    NAME: ClassVar[str]
    TASK: ClassVar[str]
    FEATURES: Sequence[str]

    def save(self, folder: Folder) -> dict: ...

    @classmethod
    def load(cls, folder: Folder, state: dict) -> Self: ...


M = TypeVar("M", bound=Storable)


@dataclass(frozen=True)
class Saved(Generic[M]):
    """A model as it came back from the store."""

    model: M
    manifest: dict
    folder: Folder

    @property
    def version(self) -> str:
        return self.manifest["version"]

    def require_features(self, columns: Sequence[str]) -> None:
        """Refuse a table that lacks the saved features or has them in another order."""
        _require_matching_features(
            self.manifest,
            [name for name in columns if name in self.manifest["features"]],
        )

    def card(self) -> dict:
        return self.folder.read_json(_MODEL_CARD_FILE)

    def report(self, name: str) -> DataFrame:
        return self.folder.spark.read.parquet(f"{self.folder.path}/reports/{name}")


def _require_matching_features(manifest: dict, features: Sequence[str]) -> None:
    if list(features) != manifest["features"]:
        raise FeatureMismatchError(
            f"{manifest['model_name']} {manifest['version']} takes {manifest['features']}, not {list(features)}"
        )


class ModelStore:
    """A folder with all versions of each model. A version that was only half written is never loaded."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def save(
        self,
        model: Storable,
        about: Mapping[str, Any],
        card: Mapping[str, Any],
        reports: Mapping[str, DataFrame],
    ) -> str:
        """Save a new version and return its path. ``about`` goes into both manifest and card."""
        versions = CommitFolder(self.spark, f"{self.folder}/{model.NAME}")
        about = {
            "model_name": model.NAME,
            "task": model.TASK,
            "features": model.FEATURES,
            **about,
        }
        number = versions.next_number()
        with versions.committing(number, since=number) as target:
            writes = (
                partial(rows.write.parquet, f"{target.path}/reports/{name}")
                for name, rows in reports.items()
            )
            state, *_ = run_concurrently(
                self.spark, [partial(model.save, target), *writes]
            )
            target.write_json(_MANIFEST_FILE, {**about, "state": state})
            target.write_json(_MODEL_CARD_FILE, {**about, **card})
        return target.path

    def load(self, kind: type[M], version: str | None = None) -> Saved[M]:
        """The named version, or else the newest; refused if it was trained with other features."""
        for commit in CommitFolder(self.spark, f"{self.folder}/{kind.NAME}").commits():
            folder = Folder(self.spark, commit.path)
            manifest = folder.read_json(_MANIFEST_FILE)
            if version in (None, manifest["version"]):
                model = kind.load(folder, manifest["state"])
                _require_matching_features(manifest, model.FEATURES)
                return Saved(model, manifest, folder)
        raise ModelNotFoundError(
            f"{self.folder} holds no {version or 'version'} of {kind.NAME}; train it first"
        )

    def has(self, kind: type[Storable]) -> bool:
        return CommitFolder(self.spark, f"{self.folder}/{kind.NAME}").exists()

    def load_if_saved(self, kind: type[M]) -> Saved[M] | None:
        return self.load(kind) if self.has(kind) else None


class Member:
    """A fitted part of a model that is not MLlib's. It is a dataclass, saved by default as JSON."""

    def save(self, folder: Folder) -> None:
        folder.write_json(_COMPONENT_FILE, asdict(self))

    @classmethod
    def load(cls, folder: Folder) -> Self:
        return cls(**folder.read_json(_COMPONENT_FILE))


def save_members(
    folder: Folder, prefix: str, members: Sequence[Model | Member]
) -> dict[str, str]:
    """Save each member in its own format, and return their class names by sub-folder."""

    def save(name: str, member: Model | Member) -> None:
        member.save(
            folder.child(name)
            if isinstance(member, Member)
            else f"{folder.path}/{name}"
        )

    by_name = {f"{prefix}-{i}": member for i, member in enumerate(members)}
    run_concurrently(folder.spark, (partial(save, *entry) for entry in by_name.items()))
    return {name: type(member).__name__ for name, member in by_name.items()}


def load_components(
    folder: Folder, class_names: Mapping[str, str]
) -> list[Model | Member]:
    own = {kind.__name__: kind for kind in Member.__subclasses__()}

    def load(name: str, class_name: str) -> Model | Member:
        if class_name in own:
            return own[class_name].load(folder.child(name))
        kind = getattr(regression, class_name, None) or getattr(
            classification, class_name
        )
        return kind.load(f"{folder.path}/{name}")

    return run_concurrently(
        folder.spark, (partial(load, *entry) for entry in class_names.items())
    )
