"""SQL-expressible text queries, checked against reference SQL on sample data plus edge cases."""

import os

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from curbline.llm import queries
from curbline.queries.catalog import load_reference_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, write_data_folder, make_document_table
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def inputs():
    def load_sample_texts(name):
        path = f"{os.environ['TEST_DATA_DIR']}/sf0.01/{name}.parquet"
        return pq.read_table(path)["text"].to_pylist()

    items = [*load_sample_texts("benchmark"), *EDGE_CASE_TEXTS[:-1]]
    return {
        "documents": make_document_table(
            [*EDGE_CASE_TEXTS, *load_sample_texts("documents"), *EDGE_CASE_TEXTS]
        ),
        "benchmark": pa.table({"item_id": range(len(items)), "text": items}),
    }


@pytest.mark.parametrize(
    ("query", "finding"),
    [(queries.deduplicated_lines, "n_dropped"), (queries.benchmark_overlap, "n_hit")],
)
def test_query_matches_reference_sql(scattered, inputs, tmp_path, query, finding):
    with duckdb.connect() as conn:
        for name, table in inputs.items():
            conn.register(name, table)
        expected = conn.sql(load_reference_sql(query)).to_arrow_table()
    assert any(expected[finding].to_pylist())
    assert_same_rows(query(scattered, write_data_folder(tmp_path, **inputs)), expected)
