import os

import pytest

import corpus_pipeline
from tests.llm.helpers import with_clashing_columns


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stages_keep_the_columns_and_only_drop_rows(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    docs = spark.read.parquet(f"{d}/documents.parquet")
    rows = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, d)
        assert after.columns == docs.columns and after.schema.simpleString() == docs.schema.simpleString(), name
        left = after.count()
        assert 0.5 * rows < left <= rows, name
        docs, rows = after, left
    assert corpus_pipeline.STAGES[-1][1](spark, docs, d).count() == rows


def test_stages_leave_columns_with_their_own_names_alone(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    docs = with_clashing_columns(spark.read.parquet(f"{d}/documents.parquet"))
    extra = docs.columns[5:]
    want = docs.select(*extra).first()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, d)
        assert after.columns == docs.columns and after.select(*extra).distinct().collect() == [want], name


def test_an_empty_table_passes_every_stage(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{d}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, d).count() == 0
