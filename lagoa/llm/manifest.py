"""A Merkle manifest of a dataset: one digest that vouches for every record, and for
each record the witness that proves it.

Records of a source are the leaves of its tree, the sources' roots those of a last
one.  A tree grows by appending: a new node brings the siblings before it as a
partial witness to the open subtree that it stands for, and the siblings that follow
extend it when their run is complete.  Tasks grow aligned blocks of a tree
independently.  The roots of blocks are appended in turn, in as many rounds as
needed, and what is known above a block completes the witnesses of its leaves.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lagoa.operators.joins import row_positions
from lagoa.storage import save, work_folder

ARITY = 16
#: A task grows trees of this height, so a block has ARITY ** LEVELS leaves at most.
LEVELS = 3
BLOCK = ARITY**LEVELS

PROOF = "array<struct<before: string, after: string>>"
_STEP = pa.struct([("before", pa.string()), ("after", pa.string())])


class GrowingTree:
    """A tree over appended digests (hex text), with the witness of every subtree."""

    def __init__(self) -> None:
        self.open: list[list[str]] = [[]]
        self.before: list[list[str]] = [[]]
        self.after: list[list[str]] = [[]]

    def append(self, digest: str, level: int = 0) -> None:
        if level == len(self.open):
            for part in (self.open, self.before, self.after):
                part.append([])
        run = self.open[level]
        self.before[level].append("".join(run))
        run.append(digest)
        if len(run) == ARITY:
            self.complete(level)

    def complete(self, level: int) -> None:
        """Close the last run of a level: its nodes learn the siblings after them, and
        their parent is appended above."""
        run = self.open[level]
        whole = "".join(run)
        size = len(whole) // len(run)
        self.after[level] += [whole[size * (i + 1) :] for i in range(len(run))]
        self.open[level] = []
        self.append(sha256(whole.encode()).hexdigest(), level + 1)

    def finish(self, levels: int) -> str:
        """The root, ``levels`` above the leaves."""
        for level in range(levels):
            if self.open[level]:
                self.complete(level)
        return self.open[levels][0]

    def witness(self, leaf: int, levels: int) -> list[tuple[str, str]]:
        """Siblings before and after, from the leaf's level up."""
        places = [(level, leaf // ARITY**level) for level in range(levels)]
        return [(self.before[level][i], self.after[level][i]) for level, i in places]


def _height(leaves: int) -> int:
    """Levels that a block of a tree with so many leaves has above them."""
    levels = 0
    while leaves > 1 and levels < LEVELS:
        leaves, levels = -(-leaves // ARITY), levels + 1
    return levels


def _grow(nodes: pa.Table) -> tuple[GrowingTree, int, str]:
    tree, levels = GrowingTree(), _height(nodes["size"][0].as_py())
    for digest in nodes["digest"].to_pylist():
        tree.append(digest)
    return tree, levels, tree.finish(levels)


def _block_root(nodes: pa.Table) -> pa.Table:
    root = _grow(nodes.sort_by("at"))[2]
    size = -(-nodes["size"][0].as_py() // BLOCK)
    values = [nodes["tree"][0].as_py(), size, nodes["block"][0].as_py(), root]
    return pa.table({name: [value] for name, value in zip(("tree", "size", "at", "digest"), values)})


def _with_witnesses(nodes: pa.Table, above: pa.Table) -> pa.Table:
    nodes = nodes.sort_by("at")
    tree, levels, _ = _grow(nodes)
    higher = [(step["before"], step["after"]) for step in above["proof"][0].as_py()]
    steps = [step for leaf in range(len(nodes)) for step in tree.witness(leaf, levels) + higher]
    columns = [pa.array(part, pa.string()) for part in (zip(*steps) if steps else ([], []))]
    each = levels + len(higher)
    offsets = pa.array(range(0, each * len(nodes) + 1, each) if each else [0] * (len(nodes) + 1), pa.int32())
    proof = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(columns, fields=list(_STEP)))
    return nodes.drop_columns(["block"]).append_column("proof", proof)


def _blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("at") / BLOCK))


def _roots(nodes: DataFrame, largest: int, folder: str, name: str) -> list[DataFrame]:
    """The nodes of every round, from the given ones to one for each tree."""
    rounds = [nodes]
    while largest > 1 or len(rounds) == 1:
        grown = _blocks(rounds[-1].select("tree", "size", "at", "digest")).groupBy("tree", "block")
        grown = grown.applyInArrow(_block_root, "tree long, size long, at long, digest string")
        rounds.append(save(grown, folder, f"{name}-{len(rounds)}"))
        largest = -(-largest // BLOCK)
    return rounds


def _witnesses(rounds: Sequence[DataFrame], above: DataFrame) -> DataFrame:
    """The first round's nodes with ``proof``.  ``above`` has that of each tree's root."""
    for nodes in reversed(rounds[:-1]):
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
        known = above.select("tree", F.col("at").alias("block"), "proof").groupBy("tree", "block")
        above = _blocks(nodes).groupBy("tree", "block").cogroup(known).applyInArrow(_with_witnesses, f"{schema}, proof {PROOF}")
    return above


def prove(leaves: DataFrame) -> DataFrame:
    """``leaves`` (``source``, ``doc_id``, ``leaf``: a digest as hex text, and any other
    columns) with ``subroot``, ``root`` and ``proof``: from the leaf up to the root,
    the siblings' digests before and after, each as one text.

    A source's leaves are in order of ``doc_id``, equal ones by ``leaf``, and sources in
    order of their UTF-8 bytes.  Nulls come first in both.  Runs of 16 nodes become one
    (the last run may be shorter) while there are several.  A source with one leaf has
    it as its subroot.  An empty table gives an empty result.  Columns named like those
    that are added are replaced.
    """
    folder = work_folder(leaves.sparkSession, "manifest")
    own = [c for c in leaves.columns if c not in ("subroot", "root", "proof")]
    rows = leaves.select("source", "doc_id", "leaf", F.struct(*own).alias("own"))
    placed = row_positions(rows, ["source", "doc_id", "leaf"], "pos")
    # A source is known by the place of its first leaf, which also puts sources in order.
    sources = placed.groupBy("source").agg(F.min("pos").alias("tree"), F.count(F.lit(1)).alias("size"))
    sources = save(sources.withColumnRenamed("source", "_source"), folder, "sources")
    count, largest = sources.agg(F.count(F.lit(1)), F.coalesce(F.max("size"), F.lit(0))).first()
    nodes = placed.join(sources, F.col("source").eqNullSafe(F.col("_source")))
    nodes = nodes.select("tree", "size", (F.col("pos") - F.col("tree")).alias("at"), F.col("leaf").alias("digest"), "own")
    rounds = _roots(nodes, largest, folder, "source")

    subroots = rounds[-1].select(F.col("tree").alias("first"), F.col("digest"))
    tops = row_positions(subroots, ["first"], "at").select(F.lit(0).cast("long").alias("tree"), F.lit(count).cast("long").alias("size"), "at", "digest", "first")
    top_rounds = _roots(tops, count, folder, "top")
    found = top_rounds[-1].first()
    nothing = top_rounds[-1].select("tree", "at", F.array().cast(PROOF).alias("proof"))
    proven = save(_witnesses(top_rounds, nothing).select(F.col("first").alias("tree"), F.lit(0).cast("long").alias("at"), "digest", "proof"), folder, "subroots")
    out = _witnesses(rounds, proven.select("tree", "at", "proof"))
    subroot = proven.select(F.col("tree").alias("_tree"), F.col("digest").alias("subroot"))
    out = out.join(subroot, F.col("tree") == F.col("_tree"))
    return out.select("own.*", "subroot", F.lit(found and found.digest).cast("string").alias("root"), "proof")


def record_digest(*values: Column) -> Column:
    """Digest of a record's values in order; each is preceded by its length, so that no
    two records read alike."""
    texts = [value.cast("string") for value in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def siblings_digest(proof: Column) -> Column:
    """Digest of all siblings' digests, from the leaf's level up."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "").cast("binary"), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to with these siblings."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]).cast("binary"), 256))


def manifest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of all documents, and how it tells altered records from others: in
    about a fifth of the documents, known by a checksum of their id, the text presented
    for verification has its letters A-Z in lower case."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    text = F.col("text")
    lowered = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    altered = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    leaves = docs.select(
        "source", "doc_id", record_digest(*fields, text).alias("leaf"), F.when(altered, record_digest(*fields, lowered)).alias("presented")
    )
    # Saved first, so that sorting the digests does not read the texts again.
    proven = prove(save(leaves, work_folder(spark, "manifest"), "leaves"))
    out = proven.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        siblings_digest(F.col("proof")).alias("proof_sha256"),
        folded_root(F.coalesce("presented", "leaf"), F.col("proof")).alias("folded_root"),
    )
    return out.withColumn("verified", F.col("folded_root") == F.col("root"))
