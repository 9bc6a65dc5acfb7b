"""Jobs whose result SQL cannot state exactly: checked against brute force,
rank bounds or held-out accuracy."""

import math
from collections import Counter, defaultdict

import pytest

from lagoa.operators import aggregates
from lagoa.plans import catalog, census, market, quality
from tests.helpers import data_dir, duck
from tests.test_operators import _components


@pytest.mark.parametrize("scale", ["odd"])
def test_identity_clusters_match_union_find(spark, scale):
    produto = spark.read.parquet(f"{data_dir(scale)}/produto.parquet").collect()
    rows = [
        {
            "id": r.IDSK,
            "p": r.IDPRODUTO,
            "n": r.NOME.strip(" \t\n\r\x0b\x0c") if r.NOME is not None else None,
            "c": r.ID_CATEGORIA,
            "cm": r.CUSTO_MEDIO,
            "v": r.VALOR_UNITARIO,
        }
        for r in produto
    ]
    expected = _components(rows, [["p"], ["n", "c", "cm", "v"]])
    got = {r.IDSK: (r.cluster_id, r.tamanho) for r in catalog.product_identity_clusters_job(spark, data_dir(scale)).collect()}
    assert got == expected


def test_limit_rows_is_a_sub_multiset(spark):
    d = data_dir("odd")
    out = Counter(tuple(r) for r in catalog.limit_rows_job(spark, d, 1000).collect())
    src = Counter(tuple(r) for r in spark.read.parquet(f"{d}/produto.parquet").collect())
    assert sum(out.values()) == min(1000, sum(src.values()))
    assert all(src[k] >= v for k, v in out.items())


def _check_ranks(groups, row_key, n_col, quantiles, rows):
    for row in rows:
        values = sorted(groups[row_key(row)])
        n = len(values)
        assert getattr(row, n_col) == n
        for q, col in quantiles:
            got = getattr(row, col)
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_price_quantiles_rank_bounds(spark):
    d = data_dir("odd")
    groups = defaultdict(list)
    for r in spark.read.parquet(f"{d}/produto.parquet").collect():
        if r.VALOR_UNITARIO is not None:
            groups[r.ID_CATEGORIA].append(r.VALOR_UNITARIO)
    rows = catalog.approx_price_quantiles_job(spark, d).collect()
    assert {r.ID_CATEGORIA for r in rows} == set(groups)
    _check_ranks(groups, lambda r: r.ID_CATEGORIA, "n", [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")], rows)


def test_residents_percentiles_rank_bounds(spark):
    d = data_dir("sf0.001")
    con = duck(d)
    groups = defaultdict(list)
    for uf, v in con.execute(
        "SELECT NM_UF, CAST(v0001 AS BIGINT) FROM setores_censitarios WHERE regexp_full_match(coalesce(v0001, ''), '[0-9]+')"
    ).fetchall():
        groups[uf].append(v)
    rows = census.residents_percentiles_job(spark, d).collect()
    assert {r.NM_UF for r in rows} == set(groups)
    _check_ranks(groups, lambda r: r.NM_UF, "n", [(0.5, "p50"), (0.9, "p90")], rows)


def test_change_percentiles_rank_bounds(spark):
    d = data_dir("sf0.001")
    groups = defaultdict(list)
    for r in market.quotes_full_history_job(spark, d).collect():
        if r.Fechamento_Variacao is not None:
            groups[r.sectorDisp].append(r.Fechamento_Variacao)
    rows = market.approx_change_percentiles_job(spark, d).collect()
    assert {r.sectorDisp for r in rows} == set(groups)
    _check_ranks(groups, lambda r: r.sectorDisp, "n", [(0.5, "p50"), (0.9, "p90")], rows)


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_resident_model_beats_the_median_on_held_out_tracts(spark, scale):
    tracts = spark.read.parquet(f"{data_dir(scale)}/setores_censitarios.parquet")
    errors = census.holdout_errors(tracts).first()
    assert errors.n > 0
    assert errors.mae_modelo <= 0.9 * errors.mae_mediana


def test_resident_estimates_cover_suppressed_tracts(spark):
    d = data_dir("odd")
    con = duck(d)
    expected = {
        r[0]
        for r in con.execute("SELECT DISTINCT CD_SETOR FROM setores_censitarios WHERE v0001 IS NULL OR v0001 = 'X'").fetchall()
    }
    rows = census.suppressed_residents_estimate_job(spark, d).collect()
    assert Counter(r.CD_SETOR for r in rows) == Counter(expected)
    assert all(r.residentes_estimados is not None and r.residentes_estimados >= 0 for r in rows)


def test_sort_collated_positions(spark):
    rows = catalog.sort_collated_job(spark, data_dir("sf0.001")).orderBy("posicao").collect()
    assert [r.posicao for r in rows] == list(range(len(rows)))


def test_suggested_categories_beat_the_most_frequent_one(spark):
    d = data_dir("sf0.1")
    produto, categoria = (spark.read.parquet(f"{d}/{t}.parquet") for t in ("produto", "categoria"))
    known = produto.join(categoria, produto.ID_CATEGORIA == categoria.IDCATEGORIA, "left_semi")
    train, held = known.filter("IDPRODUTO % 10 != 0"), known.filter("IDPRODUTO % 10 = 0")
    rows = catalog.suggest_category(held, catalog.fit_category_model(train)).collect()
    usual = train.groupBy("ID_CATEGORIA").count().orderBy("count", ascending=False).first()[0]
    right = sum(r.ID_CATEGORIA == r.categoria_sugerida for r in rows)
    assert len(rows) >= 1000
    assert right >= sum(r.ID_CATEGORIA == usual for r in rows) + 0.05 * len(rows)


def test_every_orphan_gets_an_existing_category(spark):
    d = data_dir("odd")
    orphans = catalog.catalog_orphans_job(spark, d).select("IDSK").collect()
    rows = catalog.product_category_suggestion_job(spark, d).collect()
    existing = {r.IDCATEGORIA for r in spark.read.parquet(f"{d}/categoria.parquet").collect()}
    assert Counter(r.IDSK for r in rows) == Counter(r.IDSK for r in orphans)
    assert {r.categoria_sugerida for r in rows} <= existing
    produto, categoria = (spark.read.parquet(f"{d}/{t}.parquet") for t in ("produto", "categoria"))
    unlabelled = produto.filter("ID_CATEGORIA is null")
    assert {r[1] for r in catalog.product_category_suggestion(unlabelled, categoria).collect()} == {min(existing)}


def test_table_profile_counts(spark):
    d = data_dir("sf0.01")
    con = duck(d)
    rows = quality.table_profile_job(spark, d).collect()
    assert len({(r.tabela, r.coluna) for r in rows}) == len(rows)
    for r in rows:
        c, text = f'"{r.coluna}"', r.vazios is not None
        blank = f"count_if(trim({c}, ' ') = '')" if text else "null"
        n, nulls, blanks, different = con.execute(f"SELECT count(*), count_if({c} IS NULL), {blank}, count(DISTINCT {c}) FROM {r.tabela}").fetchone()
        assert (r.linhas, r.nulos, r.vazios) == (n, nulls, blanks)
        assert abs(r.distintos - different) <= 0.05 * different


def test_column_profile_of_blank_and_equal_values(spark):
    df = spark.createDataFrame([("", 0.0, None), ("  ", -0.0, None), (None, None, None), ("a", 1.0, None)], "t string, x double, n int")
    rows = {r.coluna: tuple(r)[2:] for r in aggregates.column_profile(df, "t").collect()}
    assert rows == {"t": (4, 1, 2, 3), "x": (4, 1, None, 2), "n": (4, 4, None, 0)}
    assert {tuple(r)[2:] for r in aggregates.column_profile(df.limit(0), "t").select("*").collect()} == {(0, 0, 0, 0), (0, 0, None, 0)}
