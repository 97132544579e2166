"""Compare each exact-result query with its equivalent SQL in DuckDB, using the input tables plus edge-case rows."""

import duckdb
import pyarrow.parquet as pq
import pytest
from comparing import diff_dataframes
from odd_tables import make_edge_case_rows

from fairday.plans import catalog
from fairday.sources.tables import read_table, table_path

QUERIES_WITH_SQL = [
    name for name in catalog.get_queries() if catalog.load_equivalent_sql(name)
]


@pytest.fixture(scope="module")
def inputs(spark, make, tables, tmp_path_factory):
    """Yield a directory of tables with edge-case rows appended and a DuckDB connection exposing them as views."""
    tables_dir = str(tmp_path_factory.mktemp("tables"))
    with duckdb.connect() as conn:
        for name, rows in make_edge_case_rows().items():
            extended_df = read_table(spark, tables, name).unionByName(make(name, rows))
            pq.write_table(extended_df.toArrow(), table_path(tables_dir, name))
            conn.read_parquet(table_path(tables_dir, name)).create_view(name)
        yield tables_dir, conn


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_equivalent_sql(spark, inputs, name):
    tables_dir, conn = inputs
    expected = conn.sql(catalog.load_equivalent_sql(name)).to_arrow_table()
    actual = catalog.get_queries()[name](spark, tables_dir).toArrow()
    assert expected.num_rows > 0
    assert actual.column_names == expected.column_names
    assert diff_dataframes(actual, expected) == []
