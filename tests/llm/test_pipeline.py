import corpus_pipeline
from tests.helpers import data_dir


def test_stages_keep_the_columns_and_clean_documents(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
    assert 0.5 * before < docs.count() <= before


def test_pipeline_runs_on_rows_with_nulls_and_copies(spark):
    packed = corpus_pipeline.run(spark, data_dir("odd"))
    assert packed.count() > 0
    assert packed.groupBy("sequence_id").agg({"length": "sum"}).filter("`sum(length)` > 1024").count() == 0


def test_documents_without_any_language_label_stay(spark):
    rows = [(1, "some words", None), (2, " 12", None), (3, None, None), (4, "é", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {1, 4}
