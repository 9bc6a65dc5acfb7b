"""Token counts with a digest cache.

A count depends on a text and a tokenizer only, so it is stored under the digests
of both.  Documents look their digest up; of the texts that are new, one of each
is encoded, and its count is added to the cache.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagoa.storage import save, work_folder

TOKEN_LIMIT = 4096
CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens long"


@lru_cache(1)
def _counter(definition: bytes, kind: str) -> Callable[[str], int]:
    if kind == ".model":
        import sentencepiece

        encode = sentencepiece.SentencePieceProcessor(model_proto=definition).encode
        return lambda text: len(encode(text, add_bos=False, add_eos=False))
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def count_tokens(docs: DataFrame, tokenizer_path: str, cache: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of each whole text.

    ``tokenizer_path`` is a ``.json`` definition or a ``.model`` file.  ``cache``
    is a Parquet folder on shared storage that is made if it doesn't exist and
    only ever added to; two runs at once can add the same count twice, which does
    no harm.  A null text counts as an empty one.  Repeated rows get repeated
    results.
    """
    spark, folder = docs.sparkSession, work_folder(docs.sparkSession, "token-counts")
    with open(tokenizer_path, "rb") as file:
        definition = file.read()
    kind, version = os.path.splitext(tokenizer_path)[1], hashlib.sha256(definition).hexdigest()
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("digest", F.unhex(F.sha2("text", 256)))
    digests = save(texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "digest"), folder, "digests")
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache)

    def stored() -> DataFrame:
        kept = spark.read.schema(CACHE_SCHEMA).parquet(cache).filter(F.col("tokenizer") == version)
        return kept.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(definition, kind)
        for batch in batches:
            found = pa.array([count(text.as_py()) for text in batch.column("text")], pa.int64())
            yield pa.record_batch([pa.array([version] * len(found), pa.string()), batch.column("digest"), found], names=["tokenizer", "digest", "n_tokens"])

    # One document stands for each new text.  It is found by its id too, so that
    # the copies of a frequent text are spread over the tasks.
    number = F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("number")
    new = digests.select("digest", number).groupBy("digest").agg(F.min("number").alias("number")).join(stored(), "digest", "left_anti")
    missing = texts.select("digest", number, "text").join(new, ["digest", "number"]).dropDuplicates(["digest", "number"])
    missing.select("digest", "text").mapInArrow(run, CACHE_SCHEMA).write.mode("append").parquet(cache)
    return digests.join(stored(), "digest").select("doc_id", "n_bytes", "n_tokens")


def token_counts_job(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None, cache: str | None = None) -> DataFrame:
    """Tokens of every document, and whether they exceed the training length.
    Without ``cache`` the run begins with an empty one."""
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    counts = count_tokens(docs, tokenizer_path, cache or work_folder(spark, "token-cache"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
