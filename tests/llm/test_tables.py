import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from skyledger.llm.tables import read_table
from tests.comparing import assert_same_rows


def write_documents(data_dir, count, group_rows):
    """Write incompressible 8 kB texts to Parquet and return the rows.

    Includes a null text, a duplicate row and a column that collides with Spark's built-in ``_metadata``.
    """
    rng = random.Random(0)
    rows = [
        (doc_id, rng.randbytes(4096).hex() if doc_id else None, "mine")
        for doc_id in range(count)
    ]
    rows += rows[-1:]
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "_metadata": pa.string()}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    pq.write_table(table, data_dir / "documents.parquet", row_group_size=group_rows)
    return rows


def test_single_large_row_group_is_split_across_tasks(spark, tmp_path):
    rows = write_documents(tmp_path, 600, group_rows=1000)
    df = read_table(spark, str(tmp_path), "documents")
    assert len(df.inputFiles()) == 4
    assert_same_rows(df, rows)


@pytest.mark.parametrize(("count", "group_rows"), [(0, 1000), (10, 1000), (600, 50)])
def test_small_or_splittable_file_is_read_in_place(
    spark, configure, tmp_path, count, group_rows
):
    configure({"spark.sql.files.maxPartitionBytes": "1m"})
    rows = write_documents(tmp_path, count, group_rows)
    df = read_table(spark, str(tmp_path), "documents")
    assert df.inputFiles() == [(tmp_path / "documents.parquet").as_uri()]
    assert_same_rows(df, rows)
