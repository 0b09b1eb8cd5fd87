"""The pipeline from raw documents to packed windows, on tables with unusual columns or without rows."""

import pytest

import corpus_pipeline


@pytest.mark.parametrize("condition", ["doc_id % 4 = 0", "false"])
def test_columns_of_any_name_and_empty_tables(spark, sf001, tmp_path, condition):
    clashing = ["*", "1 row_key", "'x' text_key", "2 doc", "3 component_id", "4 hash", "5 kept", "6 spans", "7 score"]
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where(condition)
    docs.selectExpr(*clashing).write.parquet(f"{tmp_path}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    windows = corpus_pipeline.run(spark, str(tmp_path))
    found = {r.doc_id for r in windows.select("doc_id").collect()}
    assert bool(found) == (condition != "false")
    assert found <= {r.doc_id for r in docs.select("doc_id").collect()}
