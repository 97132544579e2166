"""Language identification: train on a bounded sample of labelled documents, then classify every document."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fairday.functions.draws import uniform
from fairday.llm.batches import Batches, to_list_array, iter_text_chunks
from fairday.llm.frames import text_or_empty, unique_column_name
from fairday.llm.subwords import Example, SubwordHasher, SubwordModel
from fairday.operators.ordering import top
from fairday.operators.reshape import named
from fairday.session import materialize

UNDETERMINED = "und"

_PREDICTION_COLUMNS = ("lang_pred", "score", "rejected")
_EXCERPT_WORDS = (1, 3, 9)
_CALIBRATION_STRIDE = 6
_MAX_CHUNK_BYTES = 2**20


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters. ``max_documents`` caps the labelled sample and is split evenly across languages."""

    max_documents: int = 4000
    hashing: SubwordHasher = SubwordHasher()
    dimensions: int = 16
    epochs: int = 3
    learning_rate: float = 0.5
    seed: int = 42


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained model and its language labels. Without training data, there are no labels and ``model`` is None."""

    languages: tuple[str, ...]
    model: SubwordModel | None


def _sample_per_language(
    labelled_df: DataFrame, settings: TrainingSettings
) -> DataFrame:
    """Sample distinct texts per language by text hash. Only about twice the sample size is shuffled."""
    counts_df = materialize(labelled_df.groupBy("language").count())
    num_languages = counts_df.count()
    if num_languages > settings.max_documents:
        raise ValueError(
            f"{num_languages} languages cannot be learned from {settings.max_documents} documents"
        )
    quota = settings.max_documents // max(num_languages, 1)
    sampled_df = labelled_df.withColumn(
        "draw", uniform("language sample", settings.seed, "text")
    )
    sampled_df = sampled_df.join(F.broadcast(counts_df), "language").filter(
        F.col("draw") * F.col("count") < 2 * quota
    )
    return top(
        sampled_df.select("language", "draw", "text").distinct(),
        ["language"],
        ["draw"],
        quota,
        "place",
    )


def _build_training_examples(batches: Batches, hashing: SubwordHasher) -> Batches:
    """Yield subword features for each full text and a few excerpts, so the model also learns to classify short texts."""
    for batch in batches:
        for chunk in iter_text_chunks(batch["text"], _MAX_CHUNK_BYTES):
            rows, texts = batch[chunk], []
            for text, rank in zip(rows["text"].to_pylist(), rows["place"].to_pylist()):
                words = text.split()
                starts = np.random.default_rng(rank).integers(
                    max(len(words), 1), size=len(_EXCERPT_WORDS)
                )
                texts += [
                    text,
                    *(
                        " ".join(words[start : start + size])
                        for start, size in zip(starts, _EXCERPT_WORDS)
                    ),
                ]
            buckets, counts = zip(*hashing.bags(pa.array(texts)))
            row_indices, excerpt_indices = np.divmod(
                np.arange(len(texts)), 1 + len(_EXCERPT_WORDS)
            )
            sizes = np.array([len(bag) for bag in buckets])
            examples = {
                "language": rows["language"].take(row_indices),
                "place": rows["place"].take(row_indices),
                "excerpt": excerpt_indices,
                "buckets": to_list_array(np.concatenate(buckets), sizes),
                "counts": to_list_array(np.concatenate(counts).astype(np.int32), sizes),
            }
            yield pa.record_batch(examples).filter(sizes > 0)


def train_identifier(
    documents: DataFrame,
    settings: TrainingSettings = TrainingSettings(),
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageIdentifier:
    """Train a language identifier on at most ``max_documents`` full texts, holding out a sixth for calibration.

    Rows with no label or no letters do not contribute to training, and texts are deduplicated. The result
    does not depend on row order or partitioning. Other columns are ignored.
    """
    columns = {
        "language": F.col(language_column).cast("string"),
        "text": text_or_empty(text_column),
    }
    labelled_df = documents.select(*named(columns)).filter(F.isnotnull("language"))
    schema = "language string, place int, excerpt long, buckets array<int>, counts array<int>"
    table = (
        _sample_per_language(labelled_df, settings)
        .mapInArrow(partial(_build_training_examples, hashing=settings.hashing), schema)
        .toArrow()
    )
    labels = table["language"].to_pylist()
    ranks = table["place"].to_pylist()
    languages = tuple(sorted(set(labels)))
    if not languages:
        return LanguageIdentifier((), None)

    train_set, calibration_set = [], []
    for row in pc.sort_indices(
        table, [(name, "ascending") for name in ("language", "place", "excerpt")]
    ).to_pylist():
        features = (
            table[name][row].values.to_numpy() for name in ("buckets", "counts")
        )
        split = train_set if ranks[row] % _CALIBRATION_STRIDE else calibration_set
        split.append(Example(languages.index(labels[row]), *features))
    rng = np.random.default_rng(settings.seed)
    model = SubwordModel(
        settings.hashing,
        np.zeros(
            (2**settings.hashing.bucket_bits + 1, settings.dimensions), np.float32
        ),
        rng.normal(
            0, settings.dimensions**-0.5, (settings.dimensions, len(languages))
        ).astype(np.float32),
    )
    model.train(
        train_set or calibration_set, settings.epochs, settings.learning_rate, rng
    )
    return LanguageIdentifier(languages, model.calibrated(calibration_set or train_set))


def _predict_language(
    spark: SparkSession,
    identifier: LanguageIdentifier,
    min_score: float,
    text_column: str,
) -> Column:
    # The model's size is fixed by its settings. Serialize it with cloudpickle so its class ships to the executors too.
    broadcast_scorer = spark.sparkContext.broadcast(
        cloudpickle.dumps(identifier.model and identifier.model.scorer())
    )
    labels = pa.array([*identifier.languages, UNDETERMINED])
    undetermined_id = len(identifier.languages)

    @F.arrow_udf("lang_pred string, score double, rejected boolean")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = cloudpickle.loads(broadcast_scorer.value)
        for texts in batches:
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            label_ids = np.full(len(texts), undetermined_id)
            scores = np.zeros(len(texts))
            rejected = np.zeros(len(texts), bool)
            for chunk in iter_text_chunks(texts, _MAX_CHUNK_BYTES) if scorer else ():
                probabilities, in_vocabulary = scorer(texts[chunk])
                label_ids[chunk], scores[chunk] = probabilities.argmax(
                    axis=1
                ), probabilities.max(axis=1).clip(0, 1)
                rejected[chunk] = (scores[chunk] < min_score) | ~in_vocabulary
            fields = [
                labels.take(np.where(has_letter, label_ids, undetermined_id)),
                scores * has_letter,
                rejected | ~has_letter,
            ]
            yield pa.StructArray.from_arrays(fields, _PREDICTION_COLUMNS)

    return predict(text_or_empty(text_column))


def identify_languages(
    documents: DataFrame,
    identifier: LanguageIdentifier,
    min_score: float = 0.65,
    text_column: str = "text",
) -> DataFrame:
    """Classify each full text, adding ``lang_pred``, its calibrated probability ``score``, and ``rejected``.

    A text is rejected if its score is below ``min_score`` or most of its subwords are out of vocabulary. It
    still gets the most likely language, with ties broken by name. A text that is null, empty or has no
    letters is labelled ``und``, scored zero and rejected. An identifier with no languages labels every text
    ``und`` and rejects only those without letters.

    Duplicate rows get the same prediction, and empty input produces empty output. Other columns pass
    through, except that existing columns with the three output names are overwritten.
    """
    prediction_column = unique_column_name(documents, "verdict")
    scored_df = documents.withColumn(
        prediction_column,
        _predict_language(documents.sparkSession, identifier, min_score, text_column),
    )
    return scored_df.withColumns(
        {name: F.col(prediction_column)[name] for name in _PREDICTION_COLUMNS}
    ).drop(prediction_column)


def drop_rejected(
    documents: DataFrame,
    identifier: LanguageIdentifier,
    min_score: float = 0.65,
    text_column: str = "text",
) -> DataFrame:
    """Filter out the rows that :func:`identify_languages` rejects, leaving the rest unchanged."""
    return documents.filter(
        ~_predict_language(documents.sparkSession, identifier, min_score, text_column)[
            "rejected"
        ]
    )
