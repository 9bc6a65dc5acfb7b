"""Operators behind the analyses, against brute force on small made-up rows: versions
as of a time, windows over overlapping blocks, similar sets, sequences and visits."""

import datetime as dt
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter, Window
from pyspark.sql import functions as F

from lagoa.operators.joins import join_as_of
from lagoa.operators.sequences import frequent_sequences
from lagoa.operators.similarity import set_keys, similar_sets
from lagoa.operators.windows import overlapping_blocks
from lagoa.plans import catalog, market
from lagoa.streaming import sessions
from tests.helpers import data_dir, plan_text

START = dt.datetime(2024, 1, 1)


def test_rows_get_the_version_of_their_time(spark):
    r = random.Random(1)
    versions = [(k, START + dt.timedelta(days=d), r.choice([None, "x", "y"])) for k in "ab" for d in r.sample(range(400), 6)]
    rows = [(k, START + dt.timedelta(days=r.randint(-30, 430)), i) for i, k in enumerate("abc" * 100)] + [("a", versions[0][1], 300), (None, START, 301)]
    found = join_as_of(
        spark.createDataFrame(rows, "k string, at timestamp, n int"), spark.createDataFrame(versions, "k string, since timestamp, v string"), "k", "at", "since", ["v"]
    )
    expected = set()
    for k, at, n in rows:
        held = max((v[1:] for v in versions if v[0] == k and v[1] <= at), key=lambda v: v[0], default=(None, None))
        expected.add((k, at, n, *held))
    assert {tuple(x) for x in found.collect()} == expected


def test_windows_over_blocks_see_all_neighbours(spark):
    r = random.Random(2)
    rows = [(k, START + dt.timedelta(hours=h), r.randint(0, 99)) for k, n in (("a", 200), ("b", 3)) for h in r.sample(range(9000), n)]
    table = spark.createDataFrame(rows, "k string, at timestamp, v int")
    blocks = overlapping_blocks(table, "k", "at", before=4, after=2, rows=7)
    near = Window.partitionBy("k", "bloco").orderBy("posicao").rowsBetween(-4, 2)
    plain = Window.partitionBy("k").orderBy("at").rowsBetween(-4, 2)
    found = blocks.withColumn("near", F.collect_list("v").over(near)).filter("not copia").select("k", "at", "near")
    expected = table.select("k", "at", F.collect_list("v").over(plain).alias("near"))
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))
    assert blocks.groupBy("k", "bloco").count().agg(F.max("count")).first()[0] <= 7 + 4 + 2


@pytest.mark.parametrize("least", [Fraction(2, 3), Fraction(1, 2)])
def test_every_similar_pair_is_found(spark, least):
    r = random.Random(3)
    words = [f"w{i}" for i in range(40)]
    sets = []
    for _ in range(60):
        base = r.sample(words[: r.choice([6, 12, 40])], r.choice([1, 2, 3, 5, 6, 12, 26]) % 6 + 1 if r.random() < 0.7 else 5)
        sets.append(base)
        sets.append(r.sample(base, max(1, len(base) - 1)) + r.sample(words[-5:], r.randint(0, 1)))
    sets += [words[:30], words[2:31], words[:14], words[1:15], []]
    sets = [sorted(set(s)) for s in sets]
    expected = set()
    for (a, x), (b, y) in combinations(enumerate(map(set, sets)), 2):
        if x and y and Fraction(len(x & y), len(x | y)) >= least:
            expected.add((a, b, len(x & y), len(x | y)))
    found = similar_sets(spark.createDataFrame(list(enumerate(sets)), "id long, words array<string>"), least).collect()
    assert sorted(map(tuple, found)) == sorted(expected)


def test_shared_words_of_sets_that_meet_are_counted_once(spark):
    sets = [(0, ["dry", "shirt", "red"]), (1, ["dry", "shirt"]), (2, []), (3, None), (4, ["red", "shirt", "dry"])]
    pairs = similar_sets(spark.createDataFrame(sets, "id long, words array<string>"), Fraction(2, 3))
    assert sorted(map(tuple, pairs.collect())) == [(0, 1, 2, 3), (0, 4, 3, 3), (1, 4, 2, 3)]
    conditions = [line for line in plan_text(pairs).splitlines() if line.startswith("Join condition") and "array_intersect" in line]
    assert {line.count("array_intersect") for line in conditions} == {1}


def test_sequences_are_counted_once_per_owner(spark):
    r = random.Random(4)
    events = [(o, r.choice("abcd"), r.randint(1, 9)) for o in range(25) for _ in range(r.randint(1, 7))]
    own = defaultdict(set)
    for o, item, day in events:
        own[o].add((day, item))

    def follows(history, sequence):
        day = 0
        for item in sequence:
            day = min((d for d, i in history if i == item and d > day), default=None)
            if day is None:
                return False
        return True

    expected, level = {}, [()]
    while level:
        longer = [s + (i,) for s in level for i in "abcd"]
        counts = {s: sum(follows(h, s) for h in own.values()) for s in longer}
        level = [s for s, n in counts.items() if n >= 4]
        expected |= {s: counts[s] for s in level if len(s) > 1}
    found = frequent_sequences(spark.createDataFrame(events, "o int, i string, d int"), "o", "i", "d", 4)
    assert {tuple(x.itens): x.donos for x in found.collect()} == expected
    assert frequent_sequences(spark.createDataFrame([], "o int, i string, d int"), "o", "i", "d", 1).count() == 0


def test_late_events_join_visits_and_repeated_batches_count_once(spark):
    def event(number, user, minute, kind="view", value=None):
        return number, START + dt.timedelta(minutes=minute), user, kind, value, None

    spark.sql("DROP TABLE IF EXISTS t_visits")
    batches = [
        [event(1, 1, 0), event(2, 1, 50, "purchase", 5.0), event(3, 2, 0), event(4, None, 0)],
        [event(5, 1, 1440 * 3)],
        # Between the first two, exactly 30 minutes from one of them; and before user 2's visit.
        [event(6, 1, 30, "purchase"), event(7, 2, -10)],
        [event(8, None, 0)],
    ]
    for number, batch in enumerate(batches):
        for _ in range(2):
            sessions.merge_events(spark, "t_visits", spark.createDataFrame(batch, sessions.EVENT_SCHEMA), number)
    found = {(v.user_id, (v.inicio - START) // dt.timedelta(minutes=1), (v.fim - v.inicio).seconds // 60, *v[3:]) for v in sessions.current_visits(spark.table("t_visits")).collect()}
    assert found == {(1, 0, 50, 3, 2, 5.0), (1, 4320, 0, 1, 0, 0.0), (2, -10, 10, 2, 0, 0.0)}


def test_merging_visits_broadcasts_none_of_them(spark, monkeypatch):
    plans = []

    def seen(write):
        return lambda df, *where: plans.append(plan_text(df)) or write(df, *where)

    monkeypatch.setattr(sessions, "save", seen(sessions.save))
    monkeypatch.setattr(sessions, "write_partitions", seen(sessions.write_partitions))
    spark.sql("DROP TABLE IF EXISTS t_large_visits")
    # The second batch starts with the stored visits, and ends before them.
    for number, minutes in enumerate([(0, 20), (0, 10)]):
        events = [(number * 100 + user * 2 + i, START + dt.timedelta(minutes=m), user, "view", None, None) for user in range(9) for i, m in enumerate(minutes)]
        sessions.merge_events(spark, "t_large_visits", spark.createDataFrame(events, sessions.EVENT_SCHEMA), number)
    found = sessions.current_visits(spark.table("t_large_visits")).collect()
    assert sorted(tuple(v[:4]) for v in found) == [(user, START, START + dt.timedelta(minutes=20), 4) for user in range(9)]
    assert "Join" in "".join(plans) and "Broadcast" not in "".join(plans)


def test_a_stream_without_events_has_no_visits(spark, tmp_path):
    spark.sql("DROP TABLE IF EXISTS t_no_visits")
    spark.createDataFrame([], sessions.EVENT_SCHEMA).write.parquet(f"{tmp_path}/landing")
    sessions.start_visits_stream(spark, f"{tmp_path}/landing", "t_no_visits", f"{tmp_path}/checkpoint").awaitTermination()
    visits = sessions.current_visits(spark.table("t_no_visits"))
    assert visits.columns == sessions.VISIT and visits.isEmpty()


@pytest.mark.parametrize("writes", [0, 1])
def test_an_interrupted_history_merge_is_made_up_for(spark, monkeypatch, writes):
    """The merge stops before or after the history is written.  The profiles are made up."""
    table = "t_history_stop"
    for name in (table, f"{table}_consultas"):
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    rows = [(i, START + dt.timedelta(days=i), f'{{"A": {{"sectorDisp": "s{i // 2}"}}}}') for i in range(6)]
    first, second = (spark.createDataFrame(part, "fetch_id long, fetched_at timestamp, payload string") for part in (rows[::2], rows[1::2]))
    market.merge_sector_history(spark, table, first)

    insert, done = DataFrameWriter.insertInto, []

    def stop(*args, **options):
        if len(done) == writes:
            raise KeyboardInterrupt
        done.append(insert(*args, **options))

    with monkeypatch.context() as broken:
        broken.setattr(DataFrameWriter, "insertInto", stop)
        with pytest.raises(KeyboardInterrupt):
            market.merge_sector_history(spark, table, second)
    merged = market.merge_sector_history(spark, table, second).collect()
    assert Counter(map(str, merged)) == Counter(map(str, market.ticker_sector_history(first.unionByName(second)).collect()))


def test_a_history_merge_leaves_other_symbols_files_alone(spark):
    """The profiles are made up."""
    table = "t_history_parts"
    for name in (table, f"{table}_consultas"):
        spark.sql(f"DROP TABLE IF EXISTS {name}")

    def fetch(number, *symbols):
        payload = ", ".join(f'"{s}": {{"sectorDisp": "s{number}"}}' for s in symbols)
        return spark.createDataFrame([(number, START + dt.timedelta(days=number), f"{{{payload}}}")], "fetch_id long, fetched_at timestamp, payload string")

    symbols = [f"S{i}" for i in range(100)]
    market.merge_sector_history(spark, table, fetch(1, *symbols))
    before = set(spark.table(table).inputFiles())
    merged = market.merge_sector_history(spark, table, fetch(2, "S7"))
    assert len(before) > 1 and len(before - set(spark.table(table).inputFiles())) == 1
    assert {(r.Ticker, r.sectorDisp, r.atual) for r in merged.collect()} == {(s, "s1", s != "S7") for s in symbols} | {("S7", "s2", True)}


def test_sql_join_equals_the_dataframe_join(spark):
    for scale in ("sf0.001", "odd"):
        by_sql, by_frame = (job(spark, data_dir(scale)) for job in (catalog.join_inner_sql_job, catalog.product_category_join_job))
        assert by_sql.columns == by_frame.columns
        assert Counter(map(tuple, by_sql.collect())) == Counter(map(tuple, by_frame.collect()))


def test_a_series_meets_a_shorter_name_but_not_itself():
    least = Fraction(2, 3)
    one, other, short = (set_keys(words, least) for words in (["h206", "dry", "shirt"], ["k118", "dry", "shirt"], ["dry", "shirt"]))

    def meet(a, b, sizes):
        return {key for key, size in a if size == sizes[1]} & {key for key, size in b if size == sizes[0]}

    assert meet(one, short, (3, 2)) and not meet(one, other, (3, 3))
