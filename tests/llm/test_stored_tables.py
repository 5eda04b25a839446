"""Intermediate tables of the text operators, as written to the shared folder."""

from __future__ import annotations

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from precinctflow.llm.arrowtext import materialize


def test_tables_of_large_rows_are_read_in_small_pieces(spark):
    """Sixty rows of a megabyte each must not form one row group, which a task would hold as a whole."""
    digits = F.transform(F.sequence(F.lit(0), F.lit((1 << 14) - 1)), lambda i: F.sha2(F.concat_ws("-", "id", i), 256))
    rows = spark.range(0, 60, 1, 1).select("id", F.array_join(digits, "").alias("text"))
    stored = materialize(rows, "large_rows")
    assert stored.count() == 60
    for path in stored.inputFiles():
        found = pq.ParquetFile(path.removeprefix("file://")).metadata
        sizes = [found.row_group(i).total_byte_size for i in range(found.num_row_groups)]
        assert max(sizes) < 40 << 20
        assert len(sizes) > 1
