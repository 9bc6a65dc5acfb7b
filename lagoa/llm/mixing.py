"""A training mix that takes from each source its share of the words.

Every source has a weight and gets that part of the whole, but never more than a few
times its own size: what it can't fill goes to the others.  The mix consists of
blocks of equally many words.  They are dealt to the sources by highest quotients
(Sainte-Laguë), so each shard, and every row of shards from the first one on, holds
whole blocks in the right proportion.  A source's documents stand in a seeded random
order, one after the other, and begin anew after the last.  Each shard takes its
blocks from where the one before it stopped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lagoa.storage import save, work_folder

WEIGHTS = (1, 2, 3)
REPEATS = 3
SHARDS = 8
SEED = 20240229
BLOCK_WORDS = 1024
#: Blocks are shorter where the smallest target would hold fewer of them than this.
BLOCKS_A_SOURCE = 256
#: Documents of a source whose places are added up together, on average.
_RUN = 1 << 13

_SPACE, _WORD = r"[\x20\x09-\x0D]", r"[^\x20\x09-\x0D]"


def count_words(text: Column) -> Column:
    """Runs of characters other than white space (null: 0).  Each run becomes one
    character first, so a long text needs no list of its words."""
    runs = F.length(F.regexp_replace(text, f"{_SPACE}*+{_WORD}++{_SPACE}*+", "x"))
    return F.when(text.rlike(_WORD), runs).otherwise(0).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, repeats: int = REPEATS) -> DataFrame:
    """``sizes`` (``source``, ``source_size`` and others) with ``number`` (from 0, by code
    point, null last) and ``target``, the words that the mix should take.

    Weights go round by number.  With ``level`` words for each unit of weight, a source
    gets the lesser of its own share and ``repeats`` times its size.  In order of how
    soon they are full, ``level`` rises as long as the next source is full before it,
    and falls from then on.  So the greatest value is the one at which all words are given out.
    """
    numbered = sizes.withColumn("number", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights) + 1).cast("int")).cast("long")
    full = numbered.withColumn("_weight", weight).withColumn("_most", F.col("source_size") * repeats)
    order = Window.orderBy(F.col("_most") / F.col("_weight"), "number")
    earlier, later = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("_most").over(earlier), F.lit(0))
    levels = full.withColumn("_level", left / F.sum("_weight").over(later))
    target = F.least(F.col("_most").cast("double"), F.max("_level").over(everything) * F.col("_weight"))
    return levels.select(*sizes.columns, "number", target.alias("target"))


def apportion(targets: DataFrame, block: int, shards: int = SHARDS, repeats: int = REPEATS) -> DataFrame:
    """``number`` and ``quotas``: for each shard the blocks of ``block`` words that a
    source has given when the shard is full.

    A source's k-th block has the quotient target / (2k - 1), and the highest quotients
    win, equal ones by number.  Blocks whose quotient is high enough for sure are only
    counted; those near the limit, three for a source on average, are ranked.  A
    source gives no block beyond ``repeats`` times its size.
    """
    by_shard = Window.partitionBy("shard")
    most = F.floor(F.col("source_size") * repeats / block)
    rows = targets.select("number", "target", most.alias("most"), F.explode(F.sequence(F.lit(1), F.lit(shards))).alias("shard"))
    rows = rows.select("*", F.sum("target").over(by_shard).alias("total"), F.count(F.lit(1)).over(by_shard).alias("sources"))
    rows = rows.withColumn("wanted", F.floor(F.floor(F.col("total") / block) * F.col("shard") / shards))

    def share(blocks: Column) -> Column:
        """Blocks of the source if ``blocks`` are dealt, but for rounding."""
        return F.least(F.col("most"), F.floor(F.col("target") * blocks / F.col("total") + 0.5))

    none = F.col("total") <= 0
    sure = F.when(none, 0).otherwise(share(F.greatest(F.col("wanted") - F.col("sources"), F.lit(0))))
    # A limit on one source's blocks leaves more for the others: at most one block for each source.
    possible = F.when(none, 0).otherwise(share(F.col("wanted") + 2 * F.col("sources")))
    rows = rows.withColumn("sure", sure.cast("long")).withColumn("possible", possible.cast("long"))
    near = rows.withColumn("open", F.col("wanted") - F.sum("sure").over(by_shard)).filter("possible > sure")
    near = near.select("number", "shard", "open", "target", F.explode(F.sequence(F.col("sure") + 1, F.col("possible"))).alias("k"))
    quotient = F.col("target") / (2 * F.col("k") - 1)
    won = near.withColumn("rank", F.row_number().over(by_shard.orderBy(quotient.desc(), "number", "k"))).filter("rank <= open")
    won = won.groupBy("number", "shard").agg(F.count(F.lit(1)).alias("won"))
    # Where full sources leave blocks that nobody near the limit takes, a later shard must not fall behind.
    so_far = F.max(F.col("sure") + F.coalesce("won", F.lit(0))).over(Window.partitionBy("number").orderBy("shard"))
    quotas = rows.join(won, ["number", "shard"], "left").select("number", "shard", so_far.alias("quota"))
    in_order = F.sort_array(F.collect_list(F.struct("shard", "quota")))
    return quotas.groupBy("number").agg(in_order["quota"].alias("quotas"))


def _places(rows: DataFrame) -> DataFrame:
    """``rows`` (with the number of their source's ``documents``) with ``place``: the words of its source that come before each document.

    Places are added up in runs of documents with neighbouring random numbers, and the
    runs' totals, one row each, do the rest."""
    width = F.lit(1 << 62) / (F.floor(F.col("documents") / _RUN) + 1)
    rows = rows.withColumn("run", F.floor(F.shiftrightunsigned("draw", 2) / width)).drop("documents")
    before = Window.partitionBy("number", "run").orderBy("draw", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("number").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("number", "run").agg(F.sum("size").alias("_words"))
    offsets = totals.select("number", "run", F.coalesce(F.sum("_words").over(earlier), F.lit(0)).alias("_offset"))
    placed = rows.withColumn("place", F.coalesce(F.sum("size").over(before), F.lit(0))).join(offsets, ["number", "run"])
    return placed.withColumn("place", F.col("place") + F.col("_offset")).drop("run", "_offset")


def mix(
    docs: DataFrame,
    weights: Sequence[int] = WEIGHTS,
    repeats: int = REPEATS,
    shards: int = SHARDS,
    seed: int = SEED,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """For every row of ``docs`` its ``doc_id``, ``source``, ``size`` in words,
    ``source_size``, the source's ``target``, and ``parts``: the ``shard`` (from 0),
    the first word (``start``, from 0) and the number of ``words`` of each piece that
    the mix takes.  A document that is taken several times has several pieces.

    The same rows, weights and seed give the same mix.  Rows without a source are one
    source, a null text has no words, and an empty table gives an empty mix.  Rows that
    are equal in all of ``doc_id``, ``source`` and ``text`` may change places.  Other
    columns are left out.
    """
    spark, folder = docs.sparkSession, work_folder(docs.sparkSession, "mix")
    draw = F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw")
    rows = save(docs.select("doc_id", "source", count_words(F.col("text")).alias("size"), draw), folder, "sizes")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    sizes = save(sizes, folder, "sources")
    targets = save(source_targets(sizes, weights, repeats), folder, "targets")
    smallest = targets.filter("target > 0").agg(F.min("target")).first()[0] or 0
    block = max(1, min(block_words, int(smallest) // BLOCKS_A_SOURCE))
    quotas = apportion(targets, block, shards, repeats)
    plan = save(targets.join(quotas, "number").withColumnRenamed("source", "_source"), folder, "quotas")
    rows = rows.join(plan.select("_source", "number", "documents"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    placed = _places(rows).join(plan.drop("_source", "documents"), "number")

    # The source is laid out `repeats` times in a row; shard i takes the words from ends[i - 1] to ends[i].
    ends = F.transform("quotas", lambda quota: quota * block)
    copies = F.transform(F.sequence(F.lit(0), F.lit(repeats - 1)), lambda copy: F.col("place") + copy * F.col("source_size"))

    def piece(first: Column, end: Column, shard: Column) -> Column:
        begin = F.greatest(first, F.when(shard > 0, F.get("ends", shard - 1)).otherwise(0))
        words = F.least(first + F.col("size"), end) - begin
        return F.struct(shard.alias("shard"), (begin - first).alias("start"), words.alias("words"))

    pieces = F.flatten(F.transform("copies", lambda first: F.transform("ends", lambda end, shard: piece(first, end, shard))))
    placed = placed.withColumn("ends", ends).withColumn("copies", copies)
    return placed.select(
        "doc_id", "source", "size", "source_size", "target", F.filter(pieces, lambda part: part["words"] > 0).alias("parts")
    )


def mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes, repeats counted."""
    mixed = mix(spark.read.parquet(f"{data_dir}/documents.parquet"))
    taken = F.aggregate("parts", F.lit(0).cast("long"), lambda total, part: total + part["words"])
    return mixed.select("doc_id", "size", "source_size", "target", taken.alias("taken"), "source", "parts")
