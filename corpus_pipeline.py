"""From raw documents to packed training sequences.

Every stage takes the documents that the one before it kept, and its result is
written and read again before the next begins, so a lost executor never costs
more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lagoa.llm.decontaminate import find_benchmark_items
from lagoa.llm.language import fit_language_model, identify_language
from lagoa.llm.packing import cut_documents, pack, read_tokenizer
from lagoa.llm.repeats import remove_repeats
from lagoa.llm.simhash import near_duplicates
from lagoa.storage import save, work_folder


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language the model is sure enough of.  It learns from the
    labels that the documents carry; null texts and texts without a letter go.
    Without any label nothing can be told apart, and all other texts stay."""
    model = fit_language_model(docs)
    if model is None:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = identify_language(docs, model)
    return found.filter("not lang_rejected").select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group, whatever its id, and one of equal rows."""
    rows = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    groups = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"))
    first = groups.filter("doc_id = component_id").select(F.col("doc_id").alias("_row"))
    # Different documents with one hash are no copies: rather one too many stays.
    same = Window.partitionBy("_row", "doc_id", F.md5("text")).orderBy("_row")
    kept = rows.join(first, "_row", "left_semi").withColumn("_copy", F.row_number().over(same))
    return kept.filter("_copy = 1").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that occur more than once.  A character of
    which only some bytes remain goes too, and so does a document of which nothing
    but white space remains."""
    cut = remove_repeats(docs)
    rest = F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "�", "")
    touched = F.size("spans") > 0
    text = F.when(touched, rest).otherwise(F.col("text"))
    changed = cut.withColumn("text", text).filter(~touched | F.col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.when(touched, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return changed.select(*docs.columns)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no item of the benchmark."""
    found = find_benchmark_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.filter(F.size("matches") == 0).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, in pieces with their place in a sequence."""
    return pack(cut_documents(docs, read_tokenizer()))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("repeated passage removal", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_documents),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of the folder ``sf_dir``."""
    folder = work_folder(spark, "pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = save(stage(spark, docs, sf_dir), folder, str(number))
    return docs
