"""Harmonic bin packing (Lee and Lee, 1985) of documents into training sequences.

A piece longer than 1/(k + 1) of the capacity and at most 1/k of it belongs to size class k, and a sequence
of class k holds exactly k pieces. The last class contains the shortest pieces and is packed next-fit.
Packing therefore needs only one open sequence per class and no global state: each task packs its own
documents as it tokenizes them, without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairday.llm.batches import (
    Batches,
    to_list_array,
    to_binary_array,
    sizes_to_offsets,
)
from fairday.llm.frames import select_id_and_text
from fairday.llm.tokenizing import (
    TOKEN_TYPE,
    TokenizerSettings,
    encode_batches,
    broadcast_tokenizer,
)

# Maps each per-piece array column of a sequence to its column name after exploding.
_PIECE_COLUMNS = {
    "doc_ids": "doc_id",
    "starts": "start",
    "lengths": "length",
    "doc_tokens": "doc_tokens",
    "offsets": "offset",
}
_SEQUENCE_SCHEMA = "n_tokens long, token_ids binary, " + ", ".join(
    f"{name} array<long>" for name in _PIECE_COLUMNS
)


@dataclass(frozen=True)
class PackingRule:
    """Packing parameters. ``max_slack`` is the fraction of its slot that a piece may leave empty.

    A piece with more slack is split so that its first part fills a slot of the next class. With
    ``max_slack=1``, only documents longer than the capacity are split, at the cost of more padding.
    """

    capacity: int = 1024
    classes: int = 16
    max_slack: float = 1 / 16
    pad_id: int = 0

    def class_of(self, length: int) -> int:
        return min(self.capacity // length, self.classes)

    def cut(self, length: int) -> Iterator[int]:
        """Yield the lengths of a document's pieces, in order."""
        while length:
            piece_length = min(length, self.capacity)
            size_class = self.class_of(piece_length)
            if size_class < self.classes and piece_length < (1 - self.max_slack) * (
                self.capacity // size_class
            ):
                piece_length = self.capacity // (size_class + 1)
            yield piece_length
            length -= piece_length


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray


class _OpenSequences:
    """Buffers one partially filled sequence per size class."""

    def __init__(self, rule: PackingRule):
        self._rule = rule
        self._pieces: dict[int, list[_Piece]] = {}
        self._short_tokens = 0

    def add(self, piece: _Piece) -> Iterator[list[_Piece]]:
        """Add a piece and yield any sequence that is closed as a result."""
        size_class = self._rule.class_of(len(piece.ids))
        if size_class == self._rule.classes:
            if self._short_tokens + len(piece.ids) > self._rule.capacity:
                self._short_tokens = 0
                yield self._pieces.pop(size_class)
            self._short_tokens += len(piece.ids)
        self._pieces.setdefault(size_class, []).append(piece)
        if len(self._pieces[size_class]) == size_class < self._rule.classes:
            yield self._pieces.pop(size_class)

    def unfinished(self) -> list[list[_Piece]]:
        return list(self._pieces.values())


def _to_record_batch(
    sequences: list[list[_Piece]], rule: PackingRule
) -> pa.RecordBatch:
    doc_ids, starts, doc_tokens, token_ids = zip(
        *(piece for sequence in sequences for piece in sequence)
    )
    piece_counts = [len(sequence) for sequence in sequences]
    lengths = [len(piece_ids) for piece_ids in token_ids]
    piece_bounds = sizes_to_offsets(lengths)
    sequence_bounds = piece_bounds[sizes_to_offsets(piece_counts)]
    padded = np.full((len(sequences), rule.capacity), rule.pad_id, TOKEN_TYPE)
    padded[np.arange(rule.capacity) < np.diff(sequence_bounds)[:, None]] = (
        np.concatenate(token_ids)
    )
    offsets = piece_bounds[:-1] - np.repeat(sequence_bounds[:-1], piece_counts)
    piece_columns = zip(_PIECE_COLUMNS, (doc_ids, starts, lengths, doc_tokens, offsets))
    return pa.record_batch(
        {
            "n_tokens": np.diff(sequence_bounds),
            "token_ids": to_binary_array(
                padded.ravel(), rule.capacity * np.arange(len(sequences) + 1)
            ).cast(pa.binary()),
            **{
                name: to_list_array(pa.array(values, pa.int64()), piece_counts)
                for name, values in piece_columns
            },
        }
    )


def _pack_partition(
    batches: Batches, tokenizer: Broadcast, rule: PackingRule
) -> Batches:
    open_sequences = _OpenSequences(rule)
    for encoded in encode_batches(batches, tokenizer):
        closed_sequences = []
        for doc_id, token_ids in zip(
            encoded.doc_ids.to_pylist(), np.split(encoded.ids, encoded.offsets[1:-1])
        ):
            start = 0
            for length in rule.cut(len(token_ids)):
                # Copy the slice so that a buffered piece does not keep its whole batch in memory.
                closed_sequences += open_sequences.add(
                    _Piece(
                        doc_id,
                        start,
                        len(token_ids),
                        token_ids[start : start + length].copy(),
                    )
                )
                start += length
        if closed_sequences:
            yield _to_record_batch(closed_sequences, rule)
    if open_sequences.unfinished():
        yield _to_record_batch(open_sequences.unfinished(), rule)


def pack_documents(
    documents: DataFrame,
    rule: PackingRule = PackingRule(),
    tokenization: TokenizerSettings = TokenizerSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize and pack documents, returning one row per sequence. Every token belongs to exactly one piece.

    ``token_ids`` holds ``n_tokens`` ids, padded to the capacity, as little-endian uint32. The array columns
    have one entry per piece: ``doc_ids``, ``starts`` within the document, ``lengths``, the document's total
    ``doc_tokens``, and ``offsets`` within the sequence. ``sequence_id`` is unique but not consecutive.

    A null or empty text yields only the end-of-text token. Duplicate rows and rows with a null id are all
    packed. Other columns are ignored, and empty input produces empty output.
    """
    pack = partial(
        _pack_partition,
        tokenizer=broadcast_tokenizer(documents.sparkSession, tokenization),
        rule=rule,
    )
    sequences_df = select_id_and_text(documents, id_column, text_column).mapInArrow(
        pack, _SEQUENCE_SCHEMA
    )
    return sequences_df.select(
        F.monotonically_increasing_id().alias("sequence_id"), "*"
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, each with its own slice of ``token_ids``."""
    pieces_df = sequences.select(
        "sequence_id", "token_ids", F.inline(F.arrays_zip(*_PIECE_COLUMNS))
    )
    byte_offset, byte_length = (
        (F.col(name) * TOKEN_TYPE.itemsize).cast("int") for name in ("offset", "length")
    )
    piece_token_ids = F.col("token_ids").substr(byte_offset + 1, byte_length)
    return pieces_df.withColumnsRenamed(_PIECE_COLUMNS).withColumn(
        "token_ids", piece_token_ids
    )
