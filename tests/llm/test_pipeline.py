"""The stages in a row, over whole and odd tables."""

import pytest

import corpus_pipeline
from shelfwise.session import written


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stages_keep_the_columns_and_pack_what_is_left(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    given = spark.read.parquet(f"{root}/documents.parquet")
    docs = given
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = written(spark, stage(spark, docs, root), "stage")
        assert after.columns == given.columns
        assert 0 < after.count() <= docs.count()
        docs = after
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, root)
    assert packed.filter("piece = 0").count() == docs.count()


def test_stages_take_an_empty_table(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, "").count() == 0
