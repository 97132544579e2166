from collections import Counter

from corpus_rows import (
    DOCUMENT_SCHEMA,
    make_document,
    make_edge_case_documents,
    token_ids,
    with_conflicting_columns,
)

import corpus_pipeline


def test_each_stage_consumes_previous_stage_output(
    spark, make, small_tables, tmp_path, output
):
    base_rows = [
        row.asDict()
        for row in spark.read.parquet(f"{small_tables}/documents.parquet").collect()
    ]
    base_rows = [{**row, "doc_id": row["doc_id"] + 1000} for row in base_rows]
    base_rows = [
        {**row, "text": row["text"] + "\nThe end."} if row["source"] == "src1" else row
        for row in base_rows
    ]
    longest = max(
        base_rows, key=lambda row: len(row["text"]) * (row["source"] != "src1")
    )
    injected_rows = [
        {**longest, "doc_id": 5000, "text": longest["text"] + " the"},
        make_document(5001, "0123 4567"),
    ]
    documents = with_conflicting_columns(
        make(DOCUMENT_SCHEMA, base_rows + injected_rows + make_edge_case_documents())
    )
    documents.write.parquet(f"{tmp_path}/documents.parquet")

    sequences = corpus_pipeline.run(spark, str(tmp_path), output).collect()
    stage_dfs = [
        spark.read.parquet(f"{output}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == documents.dtypes for df in stage_dfs)
    filtered, cleaned, deduplicated, mixed = (df.collect() for df in stage_dfs)

    filtered_ids = {row.doc_id for row in filtered}
    assert (
        filtered_ids.isdisjoint({100, 101, 102, 5001})
        and sum(row["doc_id"] in filtered_ids for row in base_rows) >= 195
    )
    assert len(cleaned) == len(filtered) and not any(
        "The end." in row.text.splitlines() for row in cleaned
    )
    assert all(row.n_chars == len(row.text) for row in cleaned)
    assert 5000 in filtered_ids and 5000 not in {row.doc_id for row in deduplicated}
    assert (
        len({row.text for row in deduplicated})
        == len(deduplicated)
        > 0.7 * len(base_rows)
    )
    assert set(mixed) < set(deduplicated) and max(Counter(mixed).values()) in (2, 3)

    packed_token_counts = Counter()
    expected_token_counts = Counter()
    for sequence in sequences:
        for doc_id, length in zip(sequence.doc_ids, sequence.lengths):
            packed_token_counts[doc_id] += length
    for row in mixed:
        expected_token_counts[row.doc_id] += len(token_ids(row.text))
    assert packed_token_counts == expected_token_counts


def test_empty_corpus_produces_no_sequences(spark, make, tmp_path):
    make(DOCUMENT_SCHEMA, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
