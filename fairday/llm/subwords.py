"""Linear softmax text classifier over averaged, hashed subword embeddings (Joulin et al., 2017)."""

import itertools
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fairday.llm.batches import list_sizes, get_text_buffers

# Bucket zero is reserved for positions where no subword starts. Its embedding is always zero.
_NO_SUBWORD = 0
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

_SHARPNESS_GRID = np.geomspace(1 / 8, 4, 16)
_LENGTH_POWER_GRID = (0, 0.125, 0.25, 0.375, 0.5, 0.75, 1)
_LABEL_NOISE_GRID = (0.001, 0.01, 0.03, 0.1, 0.2)
_TYPICAL_SUBWORDS = 64


@dataclass(frozen=True)
class SubwordHasher:
    """Hashes character n-grams of lowercased words, of length 1 to ``max_length`` including word boundaries."""

    max_length: int = 4
    bucket_bits: int = 18

    def buckets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash bucket for each n-gram length and position, and the number of positions per text."""
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts.cast(pa.string())), r"[^\pL\pM]+", " "
        )
        padded = pc.binary_join_element_wise("", normalized, "", " ")
        concatenated = get_text_buffers(padded)[0].tobytes().decode()
        code_points = np.frombuffer(
            (concatenated + " " * self.max_length).encode("utf-32-le"), np.uint32
        )
        is_letter = code_points != ord(" ")
        size = len(concatenated)

        buckets = np.empty((self.max_length, size), np.int32)
        hashes = np.zeros(size, np.uint32)
        has_letter = np.zeros(size, bool)
        within_word = np.ones(size, bool)
        for offset in range(self.max_length):
            hashes = (
                hashes ^ (hashes >> 15) ^ code_points[offset : offset + size]
            ) * _HASH_MULTIPLIER
            has_letter |= is_letter[offset : offset + size]
            buckets[offset] = ((hashes >> (32 - self.bucket_bits)) + 1) * (
                has_letter & within_word
            )
            if offset:
                within_word &= is_letter[offset : offset + size]
        return buckets, pc.utf8_length(padded).to_numpy()

    def bags(self, texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each text's distinct buckets and their counts."""
        buckets, sizes = self.buckets(texts)
        buckets_per_text = np.split(buckets, np.cumsum(sizes)[:-1], axis=1)
        return [
            np.unique(ids[ids != _NO_SUBWORD], return_counts=True)
            for ids in buckets_per_text
        ]


class Example(NamedTuple):
    language: int
    buckets: np.ndarray
    counts: np.ndarray


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _segment_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum consecutive segments of the given sizes. Segments must be non-empty."""
    return np.add.reduceat(values, np.cumsum(sizes) - sizes)


@dataclass(frozen=True)
class Calibration:
    """Parameters for probability calibration and out-of-distribution rejection.

    Averaging discards the amount of evidence, so logits are scaled by ``sharpness`` and a power of the
    subword count. ``label_noise`` is the fraction of labels assumed to be random. A text is outside the
    trained languages if the fraction of its subwords seen in training is below ``min_familiar``.
    """

    sharpness: float = 1.0
    length_power: float = 0.0
    label_noise: float = 0.0
    min_familiar: float = 0.0

    def probabilities(
        self, summed_logits: np.ndarray, n_subwords: np.ndarray
    ) -> np.ndarray:
        scale = (
            self.sharpness
            * (n_subwords / _TYPICAL_SUBWORDS) ** self.length_power
            / n_subwords
        )
        probs = _softmax(summed_logits * scale[:, None])
        return (1 - self.label_noise) * probs + self.label_noise / probs.shape[1]


@dataclass(frozen=True)
class SubwordModel:
    """Classifier parameters: per-bucket embeddings and softmax weights."""

    hashing: SubwordHasher
    embeddings: np.ndarray
    weights: np.ndarray
    calibration: Calibration = Calibration()

    def train(
        self,
        examples: list[Example],
        epochs: int,
        learning_rate: float,
        rng: np.random.Generator,
    ) -> None:
        """Minimize cross-entropy using per-example SGD with linear learning rate decay.

        Updates are normalized by the squared norm of their input, so long and short texts contribute equally.
        """
        order = np.concatenate([rng.permutation(len(examples)) for _ in range(epochs)])
        for index, lr in zip(
            order,
            np.linspace(learning_rate, 0, len(order), endpoint=False, dtype=np.float32),
        ):
            language, buckets, counts = examples[index]
            freqs = (counts / counts.sum()).astype(np.float32)
            vectors = self.embeddings.take(buckets, axis=0)
            mean_embedding = freqs @ vectors
            error = _softmax(mean_embedding @ self.weights)
            error[language] -= 1
            self.embeddings[buckets] = vectors - np.outer(
                freqs * (lr / (freqs @ freqs)), self.weights @ error
            )
            self.weights[:] -= np.outer(
                mean_embedding * (lr / 10 / (1 + mean_embedding @ mean_embedding)),
                error,
            )

    def calibrated(self, examples: list[Example]) -> "SubwordModel":
        """Return a copy calibrated by grid search to minimize log loss on ``examples``, which must be held out."""
        totals = np.array([counts.sum() for _, _, counts in examples])
        logits = (
            np.array(
                [counts @ self.embeddings[buckets] for _, buckets, counts in examples]
            )
            @ self.weights
        )
        label_idx = (
            np.arange(len(examples)),
            [example.language for example in examples],
        )
        is_known = self.embeddings.any(axis=1)
        known_fraction = (
            np.array([counts @ is_known[buckets] for _, buckets, counts in examples])
            / totals
        )
        min_known_fraction = float(np.quantile(known_fraction, 0.05)) / 2
        grid = itertools.product(_SHARPNESS_GRID, _LENGTH_POWER_GRID, _LABEL_NOISE_GRID)
        candidates = (Calibration(*params, min_known_fraction) for params in grid)
        best = min(
            candidates,
            key=lambda candidate: -np.log(
                candidate.probabilities(logits, totals)[label_idx]
            ).mean(),
        )
        return replace(self, calibration=best)

    def scorer(self) -> "Scorer":
        # Both layers are linear, so with few languages it is cheaper to average logits than embeddings.
        embedding_dim, n_classes = self.weights.shape
        fuse = n_classes < embedding_dim
        table, head = (
            (self.embeddings @ self.weights, np.eye(n_classes))
            if fuse
            else (self.embeddings, self.weights)
        )
        is_subword = np.arange(len(table)) != _NO_SUBWORD
        columns = np.vstack([is_subword, self.embeddings.any(axis=1), table.T]).astype(
            np.float32, order="C"
        )
        return Scorer(self.hashing, columns, head, self.calibration)


@dataclass(frozen=True)
class Scorer:
    """Inference-only model for tasks. ``columns`` holds each bucket's subword flag, known flag and vector."""

    hashing: SubwordHasher
    columns: np.ndarray
    head: np.ndarray
    calibration: Calibration

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's language probabilities and whether enough of its subwords were seen in training.

        Each distinct word is hashed only once.
        """
        words = pc.ascii_split_whitespace(texts)
        encoded = words.flatten().dictionary_encode()
        buckets, lengths = self.hashing.buckets(encoded.dictionary)
        buckets, codes, sizes = (
            buckets.astype(np.intp),
            encoded.indices.to_numpy().astype(np.intp),
            list_sizes(words),
        )
        word_sums = (
            _segment_sums(column.take(buckets).sum(axis=0), lengths).astype(float)
            for column in self.columns
        )
        n_subwords, n_known, *vector_sums = (
            _segment_sums(values.take(codes), sizes) for values in word_sums
        )
        n_subwords = np.maximum(n_subwords, 1)
        probabilities = self.calibration.probabilities(
            np.column_stack(vector_sums) @ self.head, n_subwords
        )
        return probabilities, n_known / n_subwords >= self.calibration.min_familiar
