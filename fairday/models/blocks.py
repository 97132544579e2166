"""Numeric tables cached on the executors as compact arrays for iterative model fitting."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from typing import Any, NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame

from fairday.models.sums import as_one_array

# Above this many tasks, use treeReduce to merge partial results on the executors first.
_MAX_COLLECTED_TASKS = 64
# Each task buffers this many bytes of finished blocks, so it rarely writes output while still reading input.
_MAX_CACHED_BYTES = 128 * 2**20


class MatrixSource(NamedTuple):
    """Numeric input for tasks. ``expand`` converts a batch of ``rows`` to matrices of shape (columns, rows)."""

    rows: DataFrame
    expand: Callable[[pa.RecordBatch], Iterable[np.ndarray]]

    @classmethod
    def of(cls, rows: DataFrame) -> Self:
        return cls(
            as_one_array(rows),
            lambda batch: [
                np.asarray(batch[0].flatten()).reshape(len(batch), -1).T.copy()
            ],
        )


class Blocks:
    """Cached blocks built by applying ``prepare_fn`` to a table's batches, as matrices of shape (columns, rows).

    Each task concatenates batches until they reach ``block_rows`` rows. Blocks stay persisted until the
    context manager exits. Lost blocks are recomputed from lineage.
    """

    def __init__(
        self,
        table: DataFrame | MatrixSource,
        prepare_fn: Callable[[np.ndarray], Any] = np.asarray,
        block_rows: int = 1,
    ):
        rows, expand = (
            table if isinstance(table, MatrixSource) else MatrixSource.of(table)
        )

        def concat_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
            buffer = []
            for matrix in (
                matrix
                for batch in filter(len, batches)
                for matrix in expand(batch)
                if matrix.size
            ):
                buffer.append(matrix)
                if sum(chunk.shape[1] for chunk in buffer) >= block_rows:
                    yield np.hstack(buffer)
                    buffer = []
            if buffer:
                yield np.hstack(buffer)

        def serialize_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            buffer, buffered_bytes = [], 0
            for matrix in concat_batches(batches):
                buffer.append(
                    pa.record_batch(
                        {
                            "block": [
                                pickle.dumps(
                                    prepare_fn(matrix), pickle.HIGHEST_PROTOCOL
                                )
                            ]
                        }
                    )
                )
                buffered_bytes += buffer[-1].nbytes
                if buffered_bytes > _MAX_CACHED_BYTES:
                    yield from buffer
                    buffer, buffered_bytes = [], 0
            yield from buffer

        # Persist the blocks in serialized form; unpickling them first would require a second Python worker.
        self._blocks = rows.mapInArrow(serialize_blocks, "block binary").rdd.persist(
            StorageLevel.MEMORY_AND_DISK
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._blocks.unpersist()

    def combine(
        self,
        stats_fn: Callable[[Any], list],
        merge_fn: Callable[[Any, Any], Any] = np.add,
    ) -> list:
        """Apply ``stats_fn`` to every block in one pass and reduce the lists element-wise with ``merge_fn``."""

        def merge(left: list, right: list) -> list:
            return list(map(merge_fn, left, right))

        def aggregate_partition(rows: Iterator[tuple[bytes]]) -> Iterator[list]:
            results = (stats_fn(pickle.loads(block)) for (block,) in rows)
            if (first := next(results, None)) is not None:
                yield reduce(merge, results, first)

        totals = self._blocks.mapPartitions(aggregate_partition)
        return (
            totals.treeReduce(merge)
            if totals.getNumPartitions() > _MAX_COLLECTED_TASKS
            else totals.reduce(merge)
        )

    def update(self, update_fn: Callable[[Any], Any]) -> None:
        def update_block(row: tuple[bytes]) -> tuple[bytes]:
            return (
                pickle.dumps(update_fn(pickle.loads(row[0])), pickle.HIGHEST_PROTOCOL),
            )

        old_blocks, self._blocks = self._blocks, self._blocks.map(update_block).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        self._blocks.count()
        old_blocks.unpersist()
