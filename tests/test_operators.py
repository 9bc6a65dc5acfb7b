"""Operators on hand-built rows: joins, positions, components, quantiles,
de-duplication and change runs, against brute-force answers."""

import random
from collections import Counter

from pyspark.sql import functions as F

from lagoa.operators import aggregates, joins
from lagoa.operators.dedup import drop_few_copies, latest_per_key, one_row_per_key
from lagoa.operators.graph import connected_components
from lagoa.operators.windows import change_runs, count_below, highest_so_far_chunked, top_k_per_group
from lagoa.plans import store
from tests.helpers import plan_text


def test_inner_join_drops_null_keys_and_suffix_join(spark):
    left = spark.createDataFrame([(1, "a"), (None, "b")], "k int, NOME string")
    right = spark.createDataFrame([(1, "x"), (None, "y")], "k2 int, NOME string")
    assert joins.join_inner(left, right, "k", "k2").count() == 1
    plain = joins.join_with_suffixes(left, right, "k", "k2", ("_l", "_r"))
    assert plain.columns == ["k", "NOME_l", "k2", "NOME_r"]
    assert plain.count() == 1
    assert joins.join_with_suffixes(left, right, "k", "k2", null_safe=True).count() == 2


def test_align_by_position_pads_shorter_side(spark):
    left = spark.createDataFrame([(1,), (2,), (3,)], "a int")
    right = spark.createDataFrame([("x",)], "b string")
    got = [(r.a, r.b) for r in joins.align_by_position(left, right, ["a"], ["b"]).collect()]
    assert got == [(1, "x"), (2, None), (3, None)]


def test_row_positions_are_dense_and_ordered(spark):
    df = spark.range(0, 5000).withColumn("k", (F.col("id") * 7919) % 5003).repartition(7)
    pos = joins.row_positions(df, ["k"]).select("k", "pos").collect()
    pairs = sorted((r.pos, r.k) for r in pos)
    assert [p for p, _ in pairs] == list(range(5000))
    assert [k for _, k in pairs] == sorted(k for _, k in pairs)


def _components(rows, keys):
    parent = {r["id"]: r["id"] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for key in keys:
        groups = {}
        for r in rows:
            v = tuple(r[c] for c in key)
            if all(x is None for x in v):
                continue
            groups.setdefault(v, []).append(r["id"])
        for ids in groups.values():
            for i in ids[1:]:
                a, b = find(ids[0]), find(i)
                if a != b:
                    parent[max(a, b)] = min(a, b)
    comp = {r["id"]: find(r["id"]) for r in rows}
    sizes = Counter(comp.values())
    return {i: (c, sizes[c]) for i, c in comp.items()}


def test_connected_components_match_union_find(spark):
    rng = random.Random(7)
    rows = []
    for i in range(300):
        rows.append({"id": i, "a": rng.randint(0, 120), "b": rng.choice([None, "x", "y"]), "c": rng.randint(0, 150)})
    # a chain that needs several rounds: 1000-1001 share a, 1001-1002 share (b, c), ...
    for j in range(12):
        rows.append({"id": 1000 + j, "a": 5000 + j // 2 * 2 if j % 2 == 0 else 5000 + (j - 1), "b": "z", "c": 9000 + (j + 1) // 2})
    df = spark.createDataFrame(rows, "id bigint, a int, b string, c int")
    got = {r.id: (r.cluster_id, r.tamanho) for r in connected_components(df, "id", [["a"], ["b", "c"]]).collect()}
    assert got == _components(rows, [["a"], ["b", "c"]])


def test_approx_quantiles_rank_error(spark):
    rng = random.Random(3)
    values = [rng.randint(0, 1000) for _ in range(5000)] + [None] * 10
    df = spark.createDataFrame([("g" if i % 3 else None, v) for i, v in enumerate(values)], "g string, v int")
    out = aggregates.approx_quantiles(df, ["g"], "v", {"p25": 0.25, "p50": 0.5, "p75": 0.75}).collect()
    for row in out:
        group = sorted(v for i, v in enumerate(values) if v is not None and (("g" if i % 3 else None) == row.g))
        n = len(group)
        assert row.n == n
        for q, got in [(0.25, row.p25), (0.5, row.p50), (0.75, row.p75)]:
            import math

            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(group) if v == got]
            assert any(abs(r - target) <= 0.01 * n for r in ranks)


def test_medians_are_exact_over_wide_ranges(spark):
    r = random.Random(8)
    rows = [("a", r.randint(-(10**15), 10**15)) for _ in range(101)] + [("b", v) for v in (3, -2, 3, 9)] + [(None, 7), ("c", None)]
    table = spark.createDataFrame(rows, "k string, v long")
    found = {x.k: (x.n, x.mediana) for x in aggregates.exact_medians(table, ["k"], "v").collect()}
    assert found == {"a": (101, float(sorted(v for k, v in rows if k == "a")[50])), "b": (4, 3.0), None: (1, 7.0)}


def test_customer_sketches_grow_by_delivery(spark):
    """The purchases are made up."""
    columns = ["id_compra", "id_cliente", "idade", "item_comprado", "valor_rs", "data_da_compra", "estado", "desconto", "frete_gratis"]
    r = random.Random(9)
    rows = [(f"P{i}", str(r.randint(1, 30)), "30", "x", "1,00", f"0{r.randint(1, 9)}/0{r.randint(1, 3)}/2024", r.choice(["SP", "RJ", "MG"]), "0", "S") for i in range(90)]
    table = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))
    spark.sql("DROP TABLE IF EXISTS t_sketches")
    for part in (0, 1, 1):
        sketches = store.add_to_customer_sketches(table.filter(F.crc32("id_compra") % 2 == part), "t_sketches")
    found = {(x.estado_a, x.estado_b): x.em_comum for x in store.customers_shared_between_states(sketches).collect()}
    states = {s: {row[1] for row in rows if row[6] == s} for s in ("MG", "RJ", "SP")}
    assert found == {(a, b): len(states[a] & states[b]) for a in states for b in states if a < b}


def test_latest_and_one_row_per_key(spark):
    df = spark.createDataFrame(
        [("s", 1, 10, 1.0), ("s", 1, 10, 1.0), ("s", 1, 20, 2.0), ("s", 2, 5, 3.0), ("t", 1, 1, None)],
        "k string, d int, at int, v double",
    )
    got = sorted(tuple(r) for r in latest_per_key(df, ["k", "d"], ["at"]).collect())
    assert got == [("s", 1, 20, 2.0), ("s", 2, 5, 3.0), ("t", 1, 1, None)]
    assert one_row_per_key(df, ["k"]).count() == 2


def test_change_runs(spark):
    rows = [("A", 1, "x", "i"), ("A", 2, "x", "i"), ("A", 3, None, "i"), ("A", 4, None, "i"), ("A", 5, "x", "i"), ("B", 1, None, None)]
    df = spark.createDataFrame(rows, "t string, at int, s string, i string")
    runs = change_runs(df, "t", ["at"], ["s", "i"], "de", "ate", "atual").select("t", "s", "de", "ate", "atual")
    got = sorted((tuple(r) for r in runs.collect()), key=lambda t: (t[0], t[2]))
    assert got == [("A", "x", 1, 3, False), ("A", None, 3, 5, False), ("A", "x", 5, None, True), ("B", None, 1, None, True)]


def test_top_k_per_group_plans_a_partial_limit(spark):
    df = spark.range(100).select((F.col("id") % 3).alias("g"), F.col("id").alias("v"))
    out = top_k_per_group(df, ["g"], [F.col("v").desc()], 2, "pos")
    assert sorted((r.g, r.v) for r in out.collect()) == [(0, 96), (0, 99), (1, 94), (1, 97), (2, 95), (2, 98)]
    assert "WindowGroupLimit" in plan_text(out)


def test_chunked_previous_value_matches_plain_lag(spark):
    from lagoa.operators.windows import previous_value_chunked

    rng = random.Random(11)
    rows = []
    for i in range(2000):
        key = "hot" if i % 3 else f"k{i % 17}"
        value = None if rng.random() < 0.05 else rng.random()
        rows.append((key, i, value))
    df = spark.createDataFrame(rows, "k string, o int, v double").withColumn("chunk", F.floor(F.col("o") / 97))
    got = {(r.k, r.o): r.p for r in previous_value_chunked(df, "k", "o", "v", "p", "chunk").collect()}
    last = {}
    expected = {}
    for k, o, v in sorted(rows, key=lambda t: (t[0], t[1])):
        expected[(k, o)] = last.get(k)
        last[k] = v
    assert got == expected


def test_sector_history_merge_equals_full_rebuild(spark):
    import datetime as dt
    import json

    from lagoa.plans import market

    def fetch(i, day, doc):
        return (i, dt.datetime(2024, 1, day, tzinfo=dt.timezone.utc), json.dumps(doc))

    # Made-up provider documents for the test.
    early = [
        fetch(1, 1, {"A3.SA": {"sectorDisp": "Energy", "industryDisp": "Oil"}, "B3.SA": "not found"}),
        fetch(2, 2, {"A3.SA": {"sectorDisp": "Energy", "industryDisp": "Oil"}, "C3.SA": {}}),
    ]
    late = [
        fetch(3, 5, {"A3.SA": {"sectorDisp": "Utilities", "industryDisp": "Oil"}, "B3.SA": {"sectorDisp": "Tech"}}),
        fetch(4, 6, {"A3.SA": {"sectorDisp": "Utilities", "industryDisp": "Oil"}, "D3.SA": {"sectorDisp": None}}),
    ]
    schema = "fetch_id bigint, fetched_at timestamp, payload string"
    table = "historico_setores_teste"
    for name in (table, f"{table}_consultas"):
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    # The second and the last fetch come first, so the others arrive late; one comes twice.
    market.merge_sector_history(spark, table, spark.createDataFrame([early[1], late[1]], schema))
    market.merge_sector_history(spark, table, spark.createDataFrame([late[1]], schema))
    market.merge_sector_history(spark, table, spark.createDataFrame(early[:1], schema))
    merged = market.merge_sector_history(spark, table, spark.createDataFrame(late[:1], schema))
    full = market.ticker_sector_history(spark.createDataFrame(early + late, schema))
    def key(r):
        return (r.Ticker, r.valido_de)

    assert sorted(merged.collect(), key=key) == sorted(full.collect(), key=key)


def test_positions_cover_every_row_in_dictionary_order(spark):
    from lagoa.operators import joins

    wide = spark.range(200_000).selectExpr("(id * 7919) % 200000 AS k", "repeat('x', 200) AS filler").cache()
    numbered = joins.row_positions(wide, ["k"])
    assert numbered.count() == 200_000 and numbered.filter("k <> pos").isEmpty()


def test_sorts_return_every_row_in_order(spark):
    from lagoa.operators.ordering import sort_ascending, sort_collated, sort_descending

    names = spark.createDataFrame([("Azul", 1), ("Água", 3), ("Abacate", 2), (None, None)], "n string, v int")
    assert [r.n for r in sort_collated(names, "n").collect()] == ["Abacate", "Água", "Azul", None]
    assert [r.v for r in sort_descending(names, "v").collect()] == [3, 2, 1, None]
    assert [r.v for r in sort_ascending(names, ["v"]).collect()] == [None, 1, 2, 3]


def test_long_chain_is_one_component(spark):
    from lagoa.operators.graph import edge_components

    found = edge_components(spark.range(3000).selectExpr("id AS a", "id + 1 AS b"), "a", "b")
    assert found.count() == 3001 and found.filter("component <> 0").isEmpty()


def test_measures_are_copied_as_rounded_floats(spark):
    from lagoa.plans.census import cast_round_columns

    rows = spark.createDataFrame([("3,126",), ("12",), ("X",), (None,)], "v string")
    got = [r.w for r in cast_round_columns(rows, {"v": "w"}).collect()]
    assert [None if x is None else round(x, 4) for x in got] == [3.13, 12.0, None, None]


def test_count_below_ranks_every_row(spark):
    values = [None, None, *(random.Random(3).randrange(400) for _ in range(3000))]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int").repartition(5)
    keys = sorted(-1 if v is None else v for v in values)
    below = {k: keys.index(k) for k in set(keys)}
    rows = count_below(df, "v", "n").collect()
    assert Counter((r.id, r.n) for r in rows) == Counter((i, below[-1 if v is None else v]) for i, v in enumerate(values))


def test_highest_so_far_carries_over_chunks(spark):
    values = [3, 1, 5, None, 2, 4, 9, 1]
    df = spark.createDataFrame([("a", i, v, i // 2) for i, v in enumerate(values)] + [("b", 0, 1, 0)], "k string, o int, v int, c int")
    rows = highest_so_far_chunked(df, "k", "o", "v", "top", "c").orderBy("k", "o").collect()
    assert [r.top for r in rows] == [3, 3, 5, 5, 5, 5, 9, 9, 1]


def test_few_copies_are_dropped_after_rows_are_dealt_out(spark, capsys):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, None), (1, None), (2, "a")], "k int, t string")
    out = drop_few_copies(df)
    out.explain()
    plan = capsys.readouterr().out
    assert sorted(out.collect(), key=str) == sorted(set(df.collect()), key=str)
    assert plan.count("Exchange") == 1 and plan.rindex("HashAggregate") < plan.index("Exchange")
