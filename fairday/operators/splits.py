"""Deterministic train/test splits, cross-validation folds and permutations."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairday.config import DAY_KEY, SEED
from fairday.functions import draws
from fairday.operators.buckets import apply_to_groups
from fairday.operators.ordering import with_running_totals
from fairday.operators.reshape import Keys
from fairday.session import get_shuffle_partitions


@dataclass(frozen=True)
class SplitSettings:
    test_share: Fraction = Fraction(1, 5)
    folds: int = 5
    seed: int = SEED


SPLIT_SETTINGS = SplitSettings()


def stratified_split(
    days: DataFrame, strata: Keys, settings: SplitSettings = SPLIT_SETTINGS
) -> DataFrame:
    """Add ``side`` (train or test) and, for training rows, ``fold``.

    Rows in each stratum are ordered by a hash of the day key and assigned round-robin, so split and
    fold sizes per stratum are within one row of their targets.
    """
    keyed = days.withColumn("_draw", draws.random_key("split", settings.seed, *DAY_KEY))
    # Bucket by the leading bits to get several hash ranges per shuffle partition. The count does not affect results.
    hash_range = F.shiftright(
        "_draw", 62 - get_shuffle_partitions(days.sparkSession).bit_length()
    )
    numbered = with_running_totals(
        keyed, strata, hash_range, ["_draw", *DAY_KEY], {"cards": F.lit(1)}
    )
    numerator, denominator = settings.test_share.as_integer_ratio()
    is_test = F.col("cards_so_far") * numerator % denominator < numerator
    train_row_number = F.expr(
        f"cards_so_far - cards_so_far * {numerator} div {denominator}"
    )
    return numbered.select(
        *days.columns,
        F.when(is_test, "test").otherwise("train").alias("side"),
        F.when(~is_test, (train_row_number - 1) % settings.folds)
        .cast("int")
        .alias("fold"),
    )


def random_split(
    days: DataFrame, settings: SplitSettings = SPLIT_SETTINGS
) -> DataFrame:
    """Add ``side`` and ``fold`` by sampling each row independently, without a shuffle."""
    is_test = draws.uniform("split", settings.seed, *DAY_KEY) < float(
        settings.test_share
    )
    fold = F.pmod(
        draws.random_key("fold", settings.seed, *DAY_KEY), F.lit(settings.folds)
    ).cast("int")
    return days.withColumns(
        {
            "side": F.when(is_test, "test").otherwise("train"),
            "fold": F.when(~is_test, fold),
        }
    )


def with_permuted_columns(
    days: DataFrame,
    columns: Sequence[str],
    repeats: int,
    rings: int,
    seed: int = SEED,
    keep: Keys | None = None,
) -> DataFrame:
    """Return each row once per ``repeat``, with the permuted values of ``columns`` in a ``donor`` struct.

    Each repeat randomly assigns rows to ``rings`` groups and cyclically shifts the values by one row
    within each group. This gives an exact permutation of the whole table without a global sort.
    ``keep`` selects which other input columns to return; the default is all of them.
    """
    output_columns = [
        name for name in days.columns if keep is None or name in (*keep, *columns)
    ]
    repeated = days.withColumn(
        "repeat", F.explode(F.sequence(F.lit(1), F.lit(repeats)))
    )
    keyed = repeated.select(
        *output_columns,
        "repeat",
        draws.random_key("permutation", seed, "repeat", *DAY_KEY).alias("_draw"),
    )

    def permute_batch(batch: pa.Table) -> pa.Table:
        random_keys = batch["_draw"].to_numpy()
        order = np.argsort(random_keys)
        ring_ids, unique_rings = pd.factorize(
            (random_keys % rings * repeats + batch["repeat"].to_numpy())[order]
        )
        order = order[
            np.argsort(
                ring_ids.astype(np.min_scalar_type(len(unique_rings))), kind="stable"
            )
        ]
        ring_sizes = np.bincount(ring_ids)
        next_positions = np.arange(1, len(order) + 1)
        next_positions[ring_sizes.cumsum() - 1] -= ring_sizes
        donor_indices = np.empty_like(order)
        donor_indices[order] = order[next_positions]
        return batch.drop_columns("_draw").append_column(
            "donor", batch.select(columns).take(donor_indices).to_struct_array()
        )

    schema = keyed.select(
        *output_columns, "repeat", F.struct(*columns).alias("donor")
    ).schema.toNullable()
    ring_key = F.struct("repeat", F.pmod("_draw", F.lit(rings)))
    return apply_to_groups(
        keyed, days.count() * repeats, ring_key, permute_batch, schema
    )
