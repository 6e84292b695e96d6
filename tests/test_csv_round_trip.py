"""What export_csv writes, read_extract reads back unchanged."""

from pyspark.sql import types as T

from leadlens.sources.extracts import read_extract
from leadlens.sources.warehouse_io import committed_versions, export_csv


def test_quotes_padding_and_line_breaks_survive(spark, tmp_path):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("note", T.StringType())])
    rows = [(1, 'say "so", twice'), (2, "  padded  "), (3, "two\nlines")]
    export_csv(spark.createDataFrame(rows, schema), f"{tmp_path}/notes")
    assert sorted(map(tuple, read_extract(spark, f"{tmp_path}/notes", schema, "csv").collect())) == rows


def test_missing_warehouse_has_no_versions(spark, tmp_path):
    assert committed_versions(spark, f"{tmp_path}/none") == []
