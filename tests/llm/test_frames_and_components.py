import random

import pytest
from corpus_rows import reference_connected_components
from pyspark.sql import functions as F

from fairday.llm import frames
from fairday.llm.components import connected_components


@pytest.mark.parametrize("limit", [frames.MAX_BROADCAST_BYTES, 0])
def test_broadcast_and_salted_lookup_joins_return_same_result(
    spark, make, monkeypatch, limit
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", limit)
    monkeypatch.setattr(frames, "ROWS_PER_SALT", 10)
    site = (
        F.when(F.col("id") < 60, "hot")
        .when(F.col("id") < 70, "unlisted")
        .when(F.col("id") < 75, "cold")
    )
    df = spark.range(0, 80, 1, 8).withColumn("site", site)
    entries = [
        ({"name": "hot"}, 1, 60),
        ({"name": "cold"}, 2, 5),
        ({"name": None}, 3, 5),
    ]
    schema = "key struct<name: string>, value int, uses long"
    lookup_df = make(
        schema, [dict(zip(["key", "value", "uses"], entry)) for entry in entries]
    )
    result = frames.join_lookup(df, frames.null_safe_key("site"), lookup_df, "found")
    assert result.columns == ["id", "site", "found"]
    assert [row.found for row in sorted(result.collect())] == [1] * 60 + [None] * 10 + [
        2
    ] * 5 + [3] * 5


def test_connected_components_match_reference_on_path_star_and_random_graphs(make):
    rng = random.Random(1)
    path_nodes = rng.sample(range(-150, 150), 300)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((5000, leaf) for leaf in range(1000, 1200)),
    ]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2300, 2600)) for _ in range(250)
    ]
    df = make(
        "a long, b long",
        [{"a": a, "b": b} for a, b in [*edges, *edges[:5], (9999, 9999)]],
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert dict(connected_components(df).collect()) == expected
