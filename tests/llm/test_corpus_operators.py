"""Corpus operators against brute force on small rows, odd ones among them.
All texts are made up for the tests."""

import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lagoa.llm import chat, decontaminate, language, licenses, packing, repeats, search, sharding, simhash, token_counts

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BYTE_LEVEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def prose(seed: int, words: int, alphabet: str = "abcdefgh") -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices(alphabet, k=r.randint(2, 7))) for _ in range(words))


def odd_texts() -> list[str | None]:
    shared = prose(1, 90)
    return [
        None, "", " \n\t", "word", shared, shared, shared + " end", prose(2, 30) + shared[:350] + prose(3, 30),
        "ab" * 300, "x" * 199, "x" * 200, "é" * 150 + prose(4, 20), prose(5, 3000), "a  b \n c", "<|endoftext|> stop", prose(2, 30),
    ]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None, None, None) for i, t in enumerate(odd_texts())]
    return spark.createDataFrame(rows + rows[4:5], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_packing_round_trip(docs, empty):
    definition = packing.read_tokenizer(BYTE_LEVEL)
    pieces = packing.pack(packing.cut_documents(docs, definition, 64), 64).collect()
    texts, encoder = dict(enumerate(odd_texts())), Tokenizer.from_str(definition)
    ids, filled = defaultdict(set), defaultdict(list)
    for p in pieces:
        ids[p.doc_id].add((p.start, bytes(p.ids)))
        filled[p.sequence_id].append((p.offset, p.length))
        assert p.length == 64 or p.piece == 0
    for doc, found in ids.items():
        whole = np.frombuffer(b"".join(b for _, b in sorted(found)), "<u4").tolist()
        assert whole == encoder.encode(texts[doc] or "", add_special_tokens=False).ids + [2]
    for places in filled.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 64
    assert packing.pack(packing.cut_documents(empty, definition)).count() == 0


def test_fillings_waste_nothing_that_can_be_used():
    assert sum(n for n, _ in packing.plan_fillings({6: 2, 4: 1, 3: 1, 1: 1}, 10)) == 2
    assert packing.best_filling(10, [7, 6, 4, 3], [1, 1, 1, 1]) == [7, 3]
    assert sorted(packing.best_filling(9, [8, 5, 2], [1, 1, 2])) == [2, 2, 5]


def fewest_sequences(pieces: list[int], capacity: int) -> int:
    """By trying every way to fill the first sequence with the largest piece."""
    if not pieces:
        return 0
    first, *others = sorted(pieces, reverse=True)
    best = len(pieces)
    for mask in range(1 << len(others)):
        with_it = [p for i, p in enumerate(others) if mask >> i & 1]
        room = capacity - first - sum(with_it)
        without = [p for i, p in enumerate(others) if not mask >> i & 1]
        # A sequence that could take another piece need not be tried.
        if room >= 0 and not any(p <= room for p in without):
            best = min(best, 1 + fewest_sequences(without, capacity))
    return best


def test_small_plans_are_the_best_there_are():
    r = random.Random(7)
    cases = [[31, 36, 44, 39, 33, 23, 48, 21, 45, 27, 42]] + [[r.randint(15, 60) for _ in range(r.randint(4, 10))] for _ in range(150)]
    for pieces in cases:
        plan = packing.plan_fillings(Counter(pieces), 100)
        assert sorted(s for n, f in plan for s in f * n) == sorted(pieces)
        assert sum(n for n, _ in plan) == fewest_sequences(pieces, 100)


def test_plans_are_no_worse_than_best_fit_decreasing():
    r = random.Random(3)
    cases = [{345: 360, 216: 180, 97: 240}] + [{r.randint(1, 1024): r.randint(1, 300) for _ in range(r.randint(1, 12))} for _ in range(20)]
    for histogram in cases:
        rooms: list[int] = []
        for size in sorted(Counter(histogram).elements(), reverse=True):
            at = min((i for i, room in enumerate(rooms) if room >= size), key=rooms.__getitem__, default=None)
            if at is None:
                rooms.append(1024 - size)
            else:
                rooms[at] -= size
        plan = packing.plan_fillings(histogram, 1024)
        packed = Counter()
        for times, filling in plan:
            assert sum(filling) <= 1024
            packed.update({s: times * n for s, n in Counter(filling).items()})
        assert packed == histogram
        assert sum(n for n, _ in packing.best_fit_decreasing(histogram, 1024)) == len(rooms)
        assert sum(n for n, _ in plan) <= len(rooms)


def test_token_counts_use_the_cache(spark, docs, empty, scratch_dir):
    cache = os.path.join(scratch_dir, "cache")
    expected = Counter((i, len(Tokenizer.from_file(BYTE_LEVEL).encode(t or "", add_special_tokens=False))) for i, t in enumerate(odd_texts()))
    expected[4, next(n for i, n in expected if i == 4)] += 1
    for _ in range(2):
        found = token_counts.count_tokens(docs, BYTE_LEVEL, cache)
        assert Counter((r.doc_id, r.n_tokens) for r in found.collect()) == expected
        assert spark.read.parquet(cache).count() == len({t or "" for t in odd_texts()})
    assert token_counts.count_tokens(empty, BYTE_LEVEL, cache).count() == 0


def test_counts_of_a_sentencepiece_model(docs, scratch_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encode = SentencePieceProcessor(model_file=path).encode
    found = token_counts.count_tokens(docs, path, os.path.join(scratch_dir, "cache")).collect()
    assert Counter(map(tuple, found)) == Counter((r.doc_id, len((r.text or "").encode()), len(encode(r.text or ""))) for r in docs.collect())


def plain_fingerprint(text: str | None) -> int:
    words = [w for w in re.split("[\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups_match_a_plain_search(spark, docs):
    r = random.Random(12)
    texts = odd_texts() + ["É A  B", "é a b", "a b"]
    for i in range(60):
        words = prose(50 + i, r.randint(100, 300)).split()
        texts += [" ".join(words), " ".join(words[: r.randint(60, 99)] + [r.choice("XY")] + words[100:]), " ".join(words[:-1])]
    bits = [plain_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if (bits[a] ^ bits[b]).bit_count() <= 2 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = simhash.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.bits % (1 << 64), r.component_id) for r in found} == {i: (b, g) for i, (b, g) in enumerate(zip(bits, group))}
    assert len(set(group)) < len(set(bits))


def test_trie_finds_every_close_pair():
    r = np.random.default_rng(5)
    base = r.integers(0, 1 << 63, 300, dtype=np.uint64)
    flipped = base ^ (np.uint64(1) << r.integers(0, 64, 300, dtype=np.uint64)) ^ (np.uint64(1) << r.integers(0, 64, 300, dtype=np.uint64))
    bits = np.unique(np.concatenate([base, flipped]))
    found = {(int(a), int(b)) for x, y in simhash.trie_links(bits, bits, 2) for a, b in zip(x, y)}
    assert found == {tuple(map(int, p)) for p in np.argwhere(np.bitwise_count(bits[:, None] ^ bits) <= 2)}


def test_near_duplicates_group_copies_and_wordless_texts(docs, empty):
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert [found[i] for i in (0, 1, 2, 4, 5)] == [0, 0, 0, 4, 4]
    assert found[12] == 12
    assert simhash.near_duplicates(empty).count() == 0


def test_chat_is_read_back_and_masks_assistant_texts(spark):
    rows = [
        (1, 0, "user", "<|end|> é"), (1, 1, "assistant", "<|text|><|| 漢字 \n"), (1, 2, None, None), (1, 3, "assistant", " b"),
        (2, 0, "assistant", None), (3, None, "user", "x"),
    ]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = chat.format_conversations(table, packing.read_tokenizer(BYTE_LEVEL))
    found = {r.conv_id: r for r in chat.summarise_formatted(formatted).collect()}
    said = "<|text|><|| 漢字 \n b"
    assert (found[1].loss_chars, found[1].loss_sha256) == (len(said), hashlib.sha256(said.encode()).hexdigest())
    turns = "".join(f"{r or ''}\n{t or ''}\n" for _, _, r, t in rows[:4])
    assert found[1].turns_sha256 == hashlib.sha256(turns.encode()).hexdigest()
    assert (found[2].n_turns, found[2].loss_chars) == (1, 0)
    # Joined first, these two would read as an escape.
    parts = spark.createDataFrame([(7, 0, "assistant", "a <"), (7, 1, "assistant", "|| b")], table.schema)
    read = chat.summarise_formatted(chat.format_conversations(parts, packing.read_tokenizer(BYTE_LEVEL))).first()
    assert (read.loss_chars, read.loss_sha256) == (7, hashlib.sha256(b"a <|| b").hexdigest())
    assert chat.format_conversations(table.limit(0), packing.read_tokenizer(BYTE_LEVEL)).count() == 0


def test_shards_hold_every_row_once(docs, empty):
    out = sharding.shuffle_into_shards(docs.withColumn("slot", F.lit("old")), shards=5, bucket_bytes=500)
    rows = out.collect()
    assert Counter((r.doc_id, r.text) for r in rows) == Counter((r.doc_id, r.text) for r in docs.collect())
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shuffle_into_shards(empty).count() == 0


def test_shards_are_in_an_order_that_the_seed_decides(spark):
    """Rows without id too are spread over buckets."""
    table = spark.createDataFrame([(None if i % 3 else i, f"{i:04}") for i in range(2000)], "doc_id long, text string")

    def order(rows, seed):
        out = sharding.shuffle_into_shards(rows, shards=2, seed=seed, bucket_bytes=500)
        return [r.text for r in sorted(out.collect(), key=lambda r: (r.shard, r.slot))]

    first, again, other = order(table, 1), order(table.repartition(7), 1), order(table, 2)
    assert first == again and sorted(first) == sorted(other)
    for shuffled in (first, other):
        # About half of all neighbours are in order, and few are next to each other in the input.
        rising = sum(a < b for a, b in zip(shuffled, shuffled[1:]))
        assert 850 < rising < 1150 and sum(int(b) - int(a) == 1 for a, b in zip(shuffled, shuffled[1:])) < 20
    assert sum(a == b for a, b in zip(first, other)) < 20


def test_repeats_match_brute_force(spark, docs, empty):
    # Ids may be negative, missing or repeated with another text.
    ids = F.when(F.col("doc_id") == 4, None).when(F.col("doc_id") == 7, 6).otherwise(2 - F.col("doc_id"))
    docs = docs.withColumn("doc_id", ids).cache()
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    for size in (200, 30):
        seen = Counter(t[i : i + size] for _, t in rows for i in range(len(t) - size + 1))
        expected = Counter()
        for doc, text in rows:
            cut = bytearray(len(text))
            for i in range(len(text) - size + 1):
                if seen[text[i : i + size]] > 1:
                    cut[i : i + size] = b"\1" * size
            expected[doc, bytes(b for b, c in zip(text, cut) if not c)] += 1
        for task_bytes in (repeats.TASK_BYTES, 500):
            found = repeats.remove_repeats(docs, size, task_bytes).collect()
            assert Counter((r.doc_id, bytes(r.kept)) for r in found) == expected
    assert repeats.remove_repeats(empty).count() == 0


def test_benchmark_items_are_found_whole_and_reordered(spark, docs, empty):
    words = prose(11, 30).split()
    benchmark = spark.createDataFrame([(1, " ".join(words)), (2, "too short"), (3, None), (4, prose(12, 30))], "item_id long, text string")
    leaked = spark.createDataFrame(
        [(100, prose(13, 50) + " " + ", ".join(words).upper()), (101, " ".join(words[15:] + ["then"] + words[:15])), (102, " ".join(words[:20]))],
        "doc_id long, text string",
    )
    found = decontaminate.find_benchmark_items(leaked.unionByName(docs.select("doc_id", "text")), benchmark)
    assert {r.doc_id: [(m.item_id, m.covered_words, m.tiles) for m in r.matches] for r in found.collect() if r.matches} == {
        100: [(1, 30, 1)],
        101: [(1, 30, 2)],
    }
    assert decontaminate.find_benchmark_items(docs, benchmark.limit(0)).filter("size(matches) > 0").count() == 0
    assert decontaminate.find_benchmark_items(empty, benchmark).count() == 0


def tiled(item: list[str], text: list[str], least: int) -> tuple[int, int]:
    """Greedy string tiling word by word."""
    free_item, free_text, covered, tiles = [True] * len(item), [True] * len(text), 0, 0
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for t in range(len(text)):
                n = 0
                while i + n < len(item) and t + n < len(text) and item[i + n] == text[t + n] and free_item[i + n] and free_text[t + n]:
                    n += 1
                best = min(best, (-n, i, t))
        n, i, t = best
        if -n < least:
            return covered, tiles
        covered, tiles = covered - n, tiles + 1
        free_item[i : i - n] = free_text[t : t - n] = [False] * -n


def test_tiles_match_a_plain_search():
    r = random.Random(6)
    for _ in range(150):
        item = r.choices("ab" if r.random() < 0.5 else "abcdef", k=r.randint(3, 25))
        text = [w for _ in range(3) for w in r.choices("abx", k=r.randint(0, 6)) + item[r.randint(0, 9) :][: r.randint(0, 20)]]
        run, row, place, _ = decontaminate.seeds(*decontaminate.flat_bytes(pa.array([" ".join(item), " ".join(text)])), 3)
        order = np.argsort(run[row == 0], kind="stable")
        sides = (run[row == 0][order], place[row == 0][order]), (run[row == 1], place[row == 1])
        if len(order):
            for pairs in (5, decontaminate.PAIRS):
                assert decontaminate.tile(*sides, 3, pairs) == tiled(item, text, 3)


def test_a_text_of_one_word_takes_bounded_memory():
    block = decontaminate.BenchmarkBlock(np.array([7]), ["so " * 40], 5)
    text = pa.array(["so " * 500_000])
    tracemalloc.start()
    found = block.matches(text, 0.8)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == {0: [{"item_id": 7, "covered_words": 40, "item_words": 40, "tiles": 1}]}
    assert peak < 300 << 20


@pytest.mark.parametrize("spread", [20, 2000])
def test_search_is_exact(spark, spread):
    r = np.random.default_rng(spread)
    values = r.integers(-spread, spread, (400, 8))
    values[7] = values[3]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)] + [(1000, [1, 2])], "id long, v array<long>")
    found = {(x.query_id, x["rank"], x.vec_id, x.score) for x in search.nearest_vectors(table.filter("id % 50 = 0"), table).collect()}
    expected = set()
    for q in range(0, 400, 50):
        scores = values @ values[q]
        order = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:5]
        expected |= {(q, k + 1, int(i), int(scores[i])) for k, i in enumerate(order)}
    assert found == expected
    unusable = spark.createDataFrame([(None, [9] * 8), (1050, []), (1100, None)], table.schema)
    wider = table.unionByName(unusable)
    assert {(x.query_id, x["rank"], x.vec_id, x.score) for x in search.nearest_vectors(wider.filter("id % 50 = 0"), wider).collect()} == expected
    assert search.nearest_vectors(table.limit(0), table.limit(0)).count() == 0


def test_search_sends_no_blocks_through_the_driver(spark, capsys):
    table = spark.range(8000).selectExpr("id", "array(id % 7, id % 11) as v").repartition(8)
    search.nearest_vectors(table.filter("id % 50 = 0"), table).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_languages_are_told_apart(spark, docs, empty):
    rows = [(i, prose(i, 40, "abcdefgh" if i % 2 else "mnopqrst"), "ab" if i % 2 else "mn") for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_language_model(table.filter("doc_id < 150"))
    found = language.identify_language(table.filter("doc_id >= 150"), model).collect()
    assert all(r.lang_pred == r.lang and not r.lang_rejected for r in found)
    odd = {r.doc_id: r for r in language.identify_language(docs, model).collect()}
    assert [(odd[i].lang_pred, odd[i].score) for i in range(3)] == [("und", 0.0)] * 3
    assert language.fit_language_model(empty) is None
    assert language.identify_language(docs, None).filter("not lang_rejected").count() == 0


def test_licenses_are_inherited_from_the_nearest_folder(spark):
    files = [
        ("a/LICENSE", "Released under the MIT License."), ("a/b/LICENSE.txt", "x\nLicensed under the Apache License, version 2.0"),
        ("a/b/c/one.py", "print(1)"), ("a/two.py", None), ("d/three.py", ""), (None, "Released under the MIT License."),
        ("a/b/own.py", "# This work is licensed under the GNU General Public License, version 3."),
    ]
    table = spark.createDataFrame(files, "path string, text string")
    clashing = table.select("*", *(F.lit(1).alias(c) for c in ("folder", "near", "own_license", "cosine")))
    found = {r.path: (r.license, r.license_from) for r in licenses.scan_licenses(clashing).collect()}
    assert found == {
        "a/LICENSE": ("MIT", "a/LICENSE"), "a/b/LICENSE.txt": ("Apache-2.0", "a/b/LICENSE.txt"), "a/b/c/one.py": ("Apache-2.0", "a/b"),
        "a/two.py": ("MIT", "a"), "d/three.py": (None, None), None: (None, None), "a/b/own.py": ("GPL-3.0-only", "a/b/own.py"),
    }
    assert licenses.scan_licenses(table.limit(0)).count() == 0


def test_own_terms_are_never_replaced_by_the_folders(spark):
    """The company's terms are made up."""
    texts = {
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0", "Licensed under CC BY 3.0": "CC-BY-3.0", "Released under the ISC License": "ISC",
        "Licensed under the Acme Company Terms": None, "Licensed as the LICENSE file says": "MIT", "All rights reserved.": "MIT",
    }
    files = [(f"a/{i}", text) for i, text in enumerate(texts)] + [("a/LICENSE", "Released under the MIT License")]
    found = {r.path: r.license for r in licenses.scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert [found[f"a/{i}"] for i in range(len(texts))] == list(texts.values())


def test_licence_files_and_headers_are_compared_as_a_whole(spark):
    """The holders are made up."""
    files = [(f"{name}/LICENSE", f"Copyright (c) 2019 Some One\n\n{text}", name) for name, text in licenses.license_texts()]
    gpl = (
        "/* list.c - lists\n * Copyright (C) 2011 Some One\n *\n * This program is free software; you can redistribute it and/or modify\n"
        " * it under the terms of the GNU General Public License as published by\n * the Free Software Foundation; either version 2 of the License, or\n"
        " * (at your option) any later version.\n */\nint x;"
    )
    files += [("a.c", gpl, "GPL-2.0-or-later"), ("b.c", "// SPDX-License-Identifier: Apache-2.0 OR MIT\nint x;", "Apache-2.0 OR MIT")]
    found = licenses.scan_licenses(spark.createDataFrame(files, "path string, text string, expected string")).collect()
    assert [r for r in found if r.license != r.expected] == []
