"""Infill texts, the dataset manifest and the source mix against plain versions.
All texts are made up for the tests."""

import random
import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from lagoa.llm import infill, manifest, mixing

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def docs(spark):
    """Texts of characters of one to four bytes, marks whole and in part, nulls,
    repeated and missing ids, and a source that holds most rows."""
    r = random.Random(3)
    parts = ["a", "Zb", "é", "日本", "😀", " ", "\n", "7", "<", "P>", "<S>", "xyz@[`{", " ", "\t"]
    texts = [None, "", "<P>", "a" * 100, "é" * 9, " \n", "ab é\n" * 30000] + ["".join(r.choices(parts, k=r.randint(0, 60))) for _ in range(5000)]
    sources = [None, "", "é", "z"] + ["most"] * 16
    rows = [(None if i % 90 == 5 else i * 7 - 500, sources[i % 20], "pt" if i % 2 else None, i, t) for i, t in enumerate(texts)]
    rows += rows[7:9] + [(rows[9][0], "most", None, None, "same id, other text"), (1, "alone", None, None, "one")]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).withColumn("size", F.lit("clash")).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def infilled(doc_id, text):
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    drawn = digest(f"1:{'' if doc_id is None else doc_id}")
    a, b, plain, suffix_first = (int(drawn[i : i + 8], 16) for i in (0, 8, 16, 24))
    n = len(units)
    first, second = sorted((a % (n + 1), b % (n + 1)))
    prefix, middle, suffix = "".join(units[:first]), "".join(units[first:second]), "".join(units[second:])
    if not text or re.search("<[PSM]>", text) or plain % 100 >= 90:
        return n, "plain", None, None, text
    if suffix_first % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_middles_move_to_the_end_and_back(docs, empty):
    out = infill.fill_in_middle(docs)
    found = out.select("*", infill.restore(F.col("output"), F.col("form")).alias("restored")).collect()
    expected = Counter((r.doc_id, r.text or "", *infilled(r.doc_id, r.text or ""), r.text or "") for r in docs.collect())
    assert Counter(map(tuple, found)) == expected
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert infill.fill_in_middle(empty).count() == 0


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each leaf the siblings before and after it on each level."""
    proofs, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 16, len(nodes))) for i in range(0, len(nodes), 16)]
        for run in runs:
            for node in run:
                for leaf in under[node]:
                    proofs[leaf].append(("".join(nodes[run[0] : node]), "".join(nodes[node + 1 : run[-1] + 1])))
        under = [[leaf for node in run for leaf in under[node]] for run in runs]
        nodes = [digest("".join(nodes[i] for i in run)) for run in runs]
    return nodes[0], proofs


def test_every_record_has_its_witness(docs, empty):
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    found = manifest.prove(docs.select("source", "doc_id", "text", manifest.record_digest(*fields).alias("leaf"), F.lit(1).alias("root"))).collect()
    by_source = defaultdict(list)
    for r in docs.collect():
        record = "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in r[:5])
        by_source[r.source].append((r.doc_id is not None, r.doc_id or 0, digest(record)))
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([leaf for _, _, leaf in sorted(by_source[s])]) for s in sources}
    root, tops = tree([trees[s][0] for s in sources])
    expected = Counter()
    for source, top in zip(sources, tops):
        for (_, _, leaf), proof in zip(sorted(by_source[source]), trees[source][1]):
            expected[source, leaf, trees[source][0], root, tuple(proof + top)] += 1
    assert Counter((r.source, r.leaf, r.subroot, r.root, tuple(map(tuple, r.proof))) for r in found) == expected
    assert max(map(len, by_source.values())) > manifest.BLOCK // 2
    assert manifest.prove(empty.select("source", "doc_id", F.col("text").alias("leaf"))).count() == 0


def test_blocks_of_a_tree_are_joined(spark, monkeypatch):
    """Trees of several rounds of blocks, from leaves that are made up."""
    sizes = {"a": 1, "b": 4096, "c": 4097, "d": 9000}
    rows = [(s, i, digest(f"{s}{i}")) for s, n in sizes.items() for i in range(n)]
    found = manifest.prove(spark.createDataFrame(rows, "source string, doc_id long, leaf string"))
    verified = found.select("source", "subroot", (manifest.folded_root(F.col("leaf"), F.col("proof")) == F.col("root")).alias("ok"))
    assert {tuple(r) for r in verified.distinct().collect()} == {(s, tree([d for t, _, d in rows if t == s])[0], True) for s in sizes}


def test_altered_records_are_told_apart(spark, scratch_dir):
    rows = [(i, "s", None, None, "Text" if i % 2 else "text") for i in range(100)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch_dir}/documents.parquet")
    found = {r.doc_id: r.verified for r in manifest.manifest_job(spark, scratch_dir).collect()}
    assert found == {i: i % 2 == 0 or zlib.crc32(str(i).encode()) % 5 > 0 for i in range(100)}


def test_sources_get_their_share(docs, empty):
    first, again = mixing.mix(docs).collect(), mixing.mix(docs.repartition(5)).collect()
    assert Counter(map(str, first)) == Counter(map(str, again))
    sizes = Counter({r.source: 0 for r in first})
    for r in docs.collect():
        sizes[r.source] += len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights, full = {s: 1 + i % 3 for i, s in enumerate(order)}, set()
    while True:
        level = (sizes.total() - 3 * sum(sizes[s] for s in full)) / sum(w for s, w in weights.items() if s not in full)
        more = {s for s in order if s not in full and level * weights[s] > 3 * sizes[s]}
        if not more:
            break
        full |= more
    targets = {s: 3 * sizes[s] if s in full else level * weights[s] for s in order}
    taken, shards = Counter(), Counter()
    for r in first:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
        assert sum(p.words for p in r.parts) <= 3 * r.size
        assert all(0 <= p.start < p.start + p.words <= r.size for p in r.parts)
        for p in r.parts:
            taken[r.source] += p.words
            shards[p.shard] += p.words
    assert full and all(taken[s] == pytest.approx(targets[s], rel=0.01, abs=2) for s in order)
    assert max(shards.values()) - min(shards.values()) < 0.01 * max(shards.values())
    assert mixing.mix(empty).count() == 0


def test_blocks_go_to_the_highest_quotients(spark):
    r = random.Random(5)
    targets = [r.choice([1, 7, 7, 40]) * r.randint(1, 900) for _ in range(40)]
    table = spark.createDataFrame([(i, 10**6, float(t)) for i, t in enumerate(targets)], "number long, source_size long, target double")
    found = {row.number: row.quotas for row in mixing.apportion(table, 10, shards=3).collect()}
    blocks = sum(targets) // 10
    ranked = sorted((-t / (2 * k - 1), i) for i, t in enumerate(targets) for k in range(1, 5000))
    for shard in range(3):
        dealt = Counter(i for _, i in ranked[: blocks * (shard + 1) // 3])
        assert {i: q[shard] for i, q in found.items()} == {i: dealt[i] for i in range(40)}


def test_words_are_counted_as_runs(spark):
    texts = [None, "", " \t\n", "a", " a  b\x0bc ", "é é x", "word" * 1000]
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [r[0] for r in table.select(mixing.count_words(F.col("text"))).collect()] == [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in texts]
