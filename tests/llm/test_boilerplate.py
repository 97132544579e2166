import duckdb
from comparing import diff_dataframes
from corpus_rows import (
    DOCUMENT_SCHEMA,
    make_document,
    preserves_conflicting_columns,
    make_edge_case_documents,
    with_conflicting_columns,
)

from fairday.llm import queries
from fairday.llm.boilerplate import BoilerplateRule, drop_boilerplate


def test_drops_only_lines_above_per_site_frequency_threshold(make):
    shop_texts = [
        "Cart\none\n\nHalf",
        " Cart\t\r\ntwo\n\nHalf\nHalf",
        "Cart\n\nCart",
        None,
    ]
    blog_texts = ["Cart\nthree", "Cart\nfour", "five", "six", "seven"]
    texts_by_site = {
        "shop": shop_texts,
        "blog": blog_texts,
        None: ["Hi", "Hi"],
        "tiny": ["alone"],
    }
    pages = [(site, text) for site, texts in texts_by_site.items() for text in texts]
    df = make(
        DOCUMENT_SCHEMA,
        [make_document(i, text, site) for i, (site, text) in enumerate(pages)],
    )
    rows = sorted(
        drop_boilerplate(
            with_conflicting_columns(df), BoilerplateRule(0.5, 2)
        ).collect()
    )
    assert [row.text for row in rows] == [
        "one\n\nHalf",
        "two\n\nHalf\nHalf",
        "",
        None,
        *blog_texts,
        "",
        "",
        "alone",
    ]
    assert [(row.lines_kept, row.lines_dropped) for row in rows[:4]] == [
        (3, 1),
        (4, 1),
        (1, 2),
        (0, 0),
    ]
    assert preserves_conflicting_columns(rows)


def test_query_matches_reference_sql_with_edge_case_rows(spark, make, tables, tmp_path):
    long_text = "\n".join(f"line {i}" for i in range(5000))
    edge_case_rows = (
        make_edge_case_documents()
        + [make_document(900, long_text, "long")] * 5
        + [make_document(901, long_text + "\nown", "long")]
    )
    documents = spark.read.parquet(f"{tables}/documents.parquet").unionByName(
        make(DOCUMENT_SCHEMA, edge_case_rows)
    )
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    with duckdb.connect() as conn:
        conn.read_parquet(f"{tmp_path}/documents.parquet/*.parquet").create_view(
            "documents"
        )
        expected = conn.sql(queries.LINES_WITHOUT_BOILERPLATE_SQL).to_arrow_table()
    assert sum(expected["lines_dropped"].to_pylist()) > 30_000
    assert (
        diff_dataframes(
            queries.lines_without_boilerplate(spark, str(tmp_path)).toArrow(), expected
        )
        == []
    )


def test_empty_input_returns_no_rows(make):
    assert drop_boilerplate(make(DOCUMENT_SCHEMA, [])).collect() == []
