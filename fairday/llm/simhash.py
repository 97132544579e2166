"""SimHash near-duplicate detection: link documents whose fingerprints are within a small Hamming distance."""

from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fairday.llm.components import connected_components
from fairday.llm.frames import document_key, join_lookup, unique_column_name
from fairday.llm.pigeonring import find_spanning_edges
from fairday.operators.reshape import summarise
from fairday.session import materialize

_SHINGLE_BATCH_SIZE = 2**16


@dataclass(frozen=True)
class SimHashSettings:
    """SimHash parameters. ``max_bucket`` caps the fingerprints compared per bucket and does not affect results."""

    shingle_words: int = 3
    max_distance: int = 2
    seed: int = 42
    max_bucket: int = 2048


def _compute_simhash(text: bytes, shingle_words: int, seed: int) -> int:
    words = text.lower().split()
    shifted_words = [
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    ]
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(seed))
    votes = np.zeros(64, np.int64)
    while len(hash_batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bits = np.unpackbits(hash_batch.view(np.uint8), bitorder="little").reshape(
            -1, 64
        )
        votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(hash_batch)
    return int.from_bytes(
        np.packbits(votes > 0, bitorder="little").tobytes(), "little", signed=True
    )


def fingerprint(text: Column, settings: SimHashSettings = SimHashSettings()) -> Column:
    """Compute a 64-bit SimHash, setting each bit that is set in more than half of the XXH64 shingle hashes.

    Text is split on ASCII whitespace, and only A-Z is lowercased. Text shorter than one shingle is
    treated as a single shingle. Null or blank text has fingerprint zero.
    """
    shingle_words = settings.shingle_words
    seed = settings.seed

    @F.arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_simhash(text.as_py() or b"", shingle_words, seed)
                for text in texts
            ],
            pa.int64(),
        )

    return simhash_udf(text.cast("string").cast("binary"))


def _assign_components(
    documents: DataFrame, settings: SimHashSettings, id_column: str, text_column: str
) -> DataFrame:
    """Return ``key``, ``fingerprint`` and component ``root`` per row, deduplicating fingerprints before the search."""
    simhash = fingerprint(F.col(text_column), settings).alias("fingerprint")
    fingerprints = materialize(
        documents.select(document_key(id_column, text_column).alias("key"), simhash)
    )
    unique_fingerprints = materialize(fingerprints.select("fingerprint").distinct())
    roots = connected_components(
        find_spanning_edges(
            unique_fingerprints, settings.max_distance, settings.max_bucket
        )
    )
    with_roots = fingerprints.join(roots, F.col("fingerprint") == F.col("node"), "left")
    return with_roots.select(
        "key", "fingerprint", F.coalesce("root", "fingerprint").alias("root")
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size``.

    ``component_id`` is the minimum id in the connected component, and is null only if all its ids are null.
    Rows with null ids are matched as usual, as are null and blank texts, which have fingerprint zero.
    Duplicate rows are preserved. Other columns are ignored, and empty input returns no rows.
    """
    rows = _assign_components(documents, settings, id_column, text_column).select(
        "key.doc_id", "fingerprint", "root"
    )
    groups = materialize(
        summarise(
            rows, ["root"], component_id=F.min("doc_id"), component_size=F.count("*")
        )
    )
    return rows.join(groups, "root").drop("root")


def drop_near_duplicates(
    documents: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep only the row with the minimum id (nulls last) in each near-duplicate group, preserving all columns.

    Ties between rows with the same id and text are broken arbitrarily. The lookup table only contains documents
    from multi-row groups, so the join does not shuffle texts as long as that table can be broadcast.
    """
    rows = _assign_components(documents, settings, id_column, text_column)
    min_key = F.min(F.struct(F.isnull("key.doc_id"), "key"))["key"]
    groups = materialize(
        summarise(rows, ["root"], first=min_key, size=F.count("*")).filter(
            F.col("size") > 1
        )
    )
    is_canonical = F.bool_or(F.col("key") == F.col("first"))
    members = summarise(
        rows.join(groups, "root"), ["key"], value=is_canonical, uses=F.count("*")
    )
    dedup_lookup = materialize(members.filter(~F.col("value") | (F.col("uses") > 1)))

    join_key = document_key(id_column, text_column)
    keep_one_column = unique_column_name(documents, "one_stays")
    flagged = join_lookup(documents, join_key, dedup_lookup, keep_one_column)
    deduplicated = flagged.filter(F.isnull(keep_one_column))
    if not dedup_lookup.filter("value").isEmpty():
        deduplicated = deduplicated.union(
            flagged.filter(F.col(keep_one_column)).dropDuplicates(
                [id_column, text_column]
            )
        )
    return deduplicated.drop(keep_one_column)
