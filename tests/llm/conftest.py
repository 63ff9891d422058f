"""Input data fixtures for the corpus queries."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, TABLES, connect_duckdb


@pytest.fixture(scope="session")
def corpus_dir(small_dir, tmp_path_factory) -> str:
    """The small corpus plus the edge-case texts, which get new IDs and nulls in other columns."""
    output_dir = tmp_path_factory.mktemp("corpus")
    for name in TABLES:
        table = pq.read_table(Path(small_dir, f"{name}.parquet"))
        if name == "documents":
            edge_cases = [
                {"doc_id": doc_id, "text": text}
                for doc_id, text in enumerate(EDGE_CASE_TEXTS, start=10**6)
            ]
            table = pa.concat_tables(
                [table, pa.Table.from_pylist(edge_cases, table.schema)]
            )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="session")
def corpus_rows(corpus_dir) -> dict[int, dict]:
    """The documents in ``corpus_dir``, keyed by ``doc_id``."""
    rows = pq.read_table(Path(corpus_dir, "documents.parquet")).to_pylist()
    return {row["doc_id"]: row for row in rows}


@pytest.fixture
def duck(corpus_dir):
    with connect_duckdb(corpus_dir) as connection:
        yield connection
