import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from snaplink.llm.groups import written

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_stages_keep_the_columns_and_shrink_the_corpus(spark, folder, request):
    path = request.getfixturevalue(folder)
    docs = spark.read.parquet(os.path.join(path, "documents.parquet"))
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = written(stage(spark, docs, path), name)
        sizes.append(docs.count())
        assert name == "bpe_tokens" or docs.columns == columns
    assert sizes[0] > sizes[1] >= sizes[2] >= sizes[3] > 0 and sizes[4] == sizes[5] > 0


def test_stages_accept_an_empty_table(spark, sf_dir):
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet")).limit(0)
    for name, stage in corpus_pipeline.STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
        assert docs.count() == 0


def test_columns_with_names_that_operators_use_stay_as_they_are(spark, sf_dir):
    clashing = ["doc_key", "shard", "n_lines", "n_words", "failed_rules", "first"]
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    docs = docs.withColumns({c: F.concat(F.lit(c), F.col("doc_id").cast("string")) for c in clashing})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, written(stage(spark, docs, sf_dir), name)
        assert docs.columns == columns and docs.count() > 0
        assert docs.where(" OR ".join(f"{c} IS NULL OR {c} != concat('{c}', doc_id)" for c in clashing)).isEmpty()
        assert docs.where("n_chars != length(text)").isEmpty()
