import duckdb
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import DOCUMENTS_SCHEMA, edge_case_documents, read_parquet_rows
from tests.support.frames import make_arrow_table


@pytest.fixture(scope="session")
def corpus_dir(spark, small_dir, tmp_path_factory) -> str:
    """Return a directory with the small sample's documents and labels, plus edge-case documents."""
    output_dir = tmp_path_factory.mktemp("corpus")
    rows = read_parquet_rows(small_dir, "documents") + edge_case_documents()
    pq.write_table(
        make_arrow_table(rows, DOCUMENTS_SCHEMA), output_dir / "documents.parquet"
    )
    pq.write_table(
        pq.read_table(f"{small_dir}/labels.parquet"), output_dir / "labels.parquet"
    )
    return str(output_dir)


@pytest.fixture
def run_sql(spark):
    def run(sql: str, rows: list[tuple]) -> list[tuple]:
        with duckdb.connect() as connection:
            connection.register("documents", make_arrow_table(rows, DOCUMENTS_SCHEMA))
            return connection.sql(sql).fetchall()

    return run
