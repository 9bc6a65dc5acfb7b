"""Product catalog: products joined to categories, priced, validated and reported.

Inputs are the ``produto`` table (one row per product version; ``IDSK`` is a
unique surrogate key that grows with each version, ``IDPRODUTO`` the product
id) and the ``categoria`` table.  Each ``*_job(spark, data_dir)`` reads the
Parquet tables under ``data_dir`` and returns the result DataFrame; the
transforms it calls take DataFrames and can be reused on any source.

Scale notes.  ``categoria`` is a dimension: joins to it are left to adaptive
execution, which broadcasts it once its measured size is known and otherwise
shuffles both sides, splitting the partition of a hot category.  Aggregates
(per category, per product) are combined map-side before the shuffle.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagoa.functions.numbers import format_currency
from lagoa.functions.text import without_accents
from lagoa.operators import aggregates, joins, windows
from lagoa.operators.columns import project_alias, rename_columns
from lagoa.operators.filters import filter_above_average
from lagoa.operators.graph import connected_components
from lagoa.operators.ordering import first_rows, limit_rows, sort_collated
from lagoa.operators.similarity import similar_sets
from lagoa.schemas import CATEGORIA, PRODUTO, PRODUTO_COLUMNS
from lagoa.session import output_dir
from lagoa.sources import csv as csv_io
from lagoa.sources.tables import overwrite_replace_schema, read_table
from lagoa.storage import save, work_folder

# ---------------------------------------------------------------- transforms

IDSK_BLOCK = 1_000_000


def product_category_join(produto: DataFrame, categoria: DataFrame) -> DataFrame:
    """Every product row with its category: produto, custo_medio,
    valor_unitario, categoria.  Rows with a NULL or unknown category id drop."""
    return joins.join_inner(
        produto,
        categoria,
        "ID_CATEGORIA",
        "IDCATEGORIA",
        [
            F.col("l.NOME").alias("produto"),
            F.col("l.CUSTO_MEDIO").alias("custo_medio"),
            F.col("l.VALOR_UNITARIO").alias("valor_unitario"),
            F.col("r.NOME").alias("categoria"),
        ],
    )


PRODUCT_CATEGORY_JOIN_SPARK_SQL = """
SELECT p.NOME AS produto, p.CUSTO_MEDIO AS custo_medio, p.VALOR_UNITARIO AS valor_unitario, c.NOME AS categoria
FROM {l} AS p INNER JOIN {r} AS c ON p.ID_CATEGORIA = c.IDCATEGORIA
"""


def products_above_average(produto: DataFrame) -> DataFrame:
    """Product rows priced strictly above the exact mean price of the table."""
    return filter_above_average(produto, "VALOR_UNITARIO")


def product_current_version(produto: DataFrame) -> DataFrame:
    """Per IDPRODUTO the row with the largest IDSK, plus its number of versions."""
    rest = [c for c in PRODUTO_COLUMNS if c != "IDPRODUTO"]
    combined = produto.groupBy("IDPRODUTO").agg(
        F.max_by(F.struct(*rest), F.col("IDSK")).alias("_row"), F.count(F.lit(1)).alias("versoes")
    )
    return combined.select("IDPRODUTO", *[F.col(f"_row.{c}").alias(c) for c in rest], "versoes")


def catalog_orphans(produto: DataFrame, categoria: DataFrame) -> DataFrame:
    """Product rows the category join drops, with the reason."""
    orphans = joins.join_anti(produto, categoria, "ID_CATEGORIA", "IDCATEGORIA")
    motivo = F.when(F.col("ID_CATEGORIA").isNull(), "sem_categoria").otherwise("categoria_inexistente")
    return orphans.select(*PRODUTO_COLUMNS, motivo.alias("motivo"))


def category_price_stats(produto: DataFrame, categoria: DataFrame) -> DataFrame:
    """Per category (also those with no products): row count and min, exact
    mean and max unit price.  Products are aggregated first, so only one row
    per category id reaches the join."""
    per_id = produto.groupBy("ID_CATEGORIA").agg(
        F.count(F.lit(1)).alias("produtos"),
        F.min("VALOR_UNITARIO").alias("preco_min"),
        aggregates.exact_mean("VALOR_UNITARIO").alias("preco_medio"),
        F.max("VALOR_UNITARIO").alias("preco_max"),
    )
    joined = categoria.join(per_id, categoria["IDCATEGORIA"] == per_id["ID_CATEGORIA"], "left")
    return joined.select(
        "IDCATEGORIA",
        F.col("NOME").alias("categoria"),
        F.coalesce("produtos", F.lit(0)).cast("bigint").alias("produtos"),
        "preco_min",
        "preco_medio",
        "preco_max",
    )


def approx_price_quantiles(produto: DataFrame, accuracy: int = aggregates.DEFAULT_ACCURACY) -> DataFrame:
    """Exact priced-row count and approximate quartiles of price per category id."""
    return aggregates.approx_quantiles(
        produto, ["ID_CATEGORIA"], "VALOR_UNITARIO", {"p25": 0.25, "p50": 0.5, "p75": 0.75}, accuracy
    )


def product_identity_clusters(produto: DataFrame) -> DataFrame:
    """Connected components of product rows linked by a shared IDPRODUTO, or by
    the same trimmed name with equal category id, cost and price (NULL equal
    to NULL).  cluster_id is the smallest IDSK of the component."""
    keyed = produto.select(
        "IDSK",
        "IDPRODUTO",
        F.trim(F.col("NOME")).alias("_nome"),
        "ID_CATEGORIA",
        "CUSTO_MEDIO",
        "VALOR_UNITARIO",
    )
    return connected_components(
        keyed,
        "IDSK",
        [["IDPRODUTO"], ["_nome", "ID_CATEGORIA", "CUSTO_MEDIO", "VALOR_UNITARIO"]],
        component_col="cluster_id",
        size_col="tamanho",
    )


def products_above_category_average(produto: DataFrame) -> DataFrame:
    """Product rows priced strictly above the exact mean of their category id.

    The per-category sum and count (one row per id) are joined back and the
    test is ``price * count > sum``, exact on decimals.
    """
    stats = (
        produto.filter(F.col("ID_CATEGORIA").isNotNull())
        .groupBy("ID_CATEGORIA")
        .agg(F.sum("VALOR_UNITARIO").alias("_s"), F.count("VALOR_UNITARIO").alias("_n"))
        .filter(F.col("_n") > 0)
    )
    joined = produto.join(stats, "ID_CATEGORIA")
    return joined.filter(F.col("VALOR_UNITARIO") * F.col("_n") > F.col("_s")).select(
        *PRODUTO_COLUMNS, (F.col("_s").cast("double") / F.col("_n")).alias("media_categoria")
    )


def product_price_changes(produto: DataFrame) -> DataFrame:
    """Per product version, the previous version's price and the exact percent
    change (decimal arithmetic, rounded half away from zero, as a double)."""
    # Versions are chunked by blocks of IDSK, so a product with very many
    # versions is spread over several window partitions.
    blocked = produto.withColumn("_bloco", F.floor(F.col("IDSK") / F.lit(IDSK_BLOCK)))
    prev = windows.previous_value_chunked(blocked, "IDPRODUTO", "IDSK", "VALOR_UNITARIO", "valor_anterior", "_bloco")
    change = F.when(
        F.col("valor_anterior") != 0,
        F.round((F.col("VALOR_UNITARIO") - F.col("valor_anterior")) / F.col("valor_anterior") * F.lit(100), 2),
    ).cast("double")
    return prev.select("IDPRODUTO", "IDSK", "VALOR_UNITARIO", "valor_anterior", change.alias("variacao"))


def join_with_suffixes(produto: DataFrame, categoria: DataFrame, suffixes=("_prod", "_cat")) -> DataFrame:
    """All columns of both sides; the clashing NOME becomes NOME_prod / NOME_cat."""
    return joins.join_with_suffixes(produto, categoria, "ID_CATEGORIA", "IDCATEGORIA", suffixes)


def price_report(produto: DataFrame, categoria: DataFrame) -> DataFrame:
    """Distinct joined products with money formatted as 'R$ 1234,50'.

    Distinct runs on the raw values (formatting is one-to-one), and the money
    columns keep their numeric twins for sorting.
    """
    joined = product_category_join(produto, categoria).distinct()
    return joined.select(
        F.col("produto").alias("Produto"),
        F.col("categoria").alias("Categoria"),
        format_currency("custo_medio").alias("CUSTO_MEDIO"),
        format_currency("valor_unitario").alias("VALOR_UNITARIO"),
        F.col("custo_medio").alias("_custo"),
        F.col("valor_unitario").alias("_valor"),
    )


def write_price_report(report: DataFrame, path: str, collation: str = "pt") -> str:
    """Write the report as one UTF-8 CSV file: Produto in dictionary order, then
    cost, then Categoria, then price, NULLs last.  As the report is one file, one
    task sorts and writes it; the join and the distinct before it are parallel."""
    ordered = sort_collated(
        report,
        "Produto",
        collation,
        then=[
            F.col("_custo").asc_nulls_last(),
            F.collate(F.col("Categoria"), collation).asc_nulls_last(),
            F.col("_valor").asc_nulls_last(),
        ],
    ).drop("_custo", "_valor")
    return csv_io.csv_extract(ordered, path)


def product_price_list(produto: DataFrame, categoria: DataFrame, n: int = 300) -> DataFrame:
    """The first ``n`` product rows by IDSK with their category, under report
    headings (a top-k, not a sort of everything)."""
    joined = join_with_suffixes(produto, categoria, ("_prod", "_cat"))
    renamed = rename_columns(
        joined,
        {"NOME_prod": "Produto", "NOME_cat": "Categoria", "CUSTO_MEDIO": "Custo Médio", "VALOR_UNITARIO": "Valor Unitário"},
    )
    return first_rows(renamed, ["IDSK"], n).select("Produto", "Categoria", "Custo Médio", "Valor Unitário")


def price_scatter_data(produto: DataFrame, categoria: DataFrame) -> DataFrame:
    """The data of the price chart: one point per joined product, x and colour
    by category, y and point size by unit price, labelled with the product."""
    joined = product_category_join(produto, categoria)
    return joined.select(
        F.col("categoria").alias("x"),
        F.col("valor_unitario").alias("y"),
        F.col("categoria").alias("cor"),
        F.col("valor_unitario").alias("tamanho"),
        F.col("produto").alias("rotulo"),
    )


# ---------------------------------------------------------------- category model


def _category_words(products: DataFrame) -> DataFrame:
    """The name's words, and the price and cost as bands that each grow by half."""
    name = F.split(F.lower(F.trim(F.coalesce("NOME", F.lit("")))), r"\s+")
    bands = [
        F.concat(F.lit(f"{c}="), F.coalesce(F.floor(F.log(1.5, F.col(c).cast("double") + 1)).cast("string"), F.lit("?")))
        for c in ("CUSTO_MEDIO", "VALOR_UNITARIO")
    ]
    return products.withColumn("_palavras", F.concat(name, F.array(*bands)))


def fit_category_model(labelled: DataFrame) -> PipelineModel:
    """Naive Bayes over names and prices, from products whose category is known."""
    stages = [
        StringIndexer(inputCol="ID_CATEGORIA", outputCol="label"),
        HashingTF(inputCol="_palavras", outputCol="features", numFeatures=1 << 13, binary=True),
        NaiveBayes(),
    ]
    return Pipeline(stages=stages).fit(_category_words(labelled))


def suggest_category(products: DataFrame, model: PipelineModel) -> DataFrame:
    """``products`` with ``categoria_sugerida``, the model's likeliest category."""
    index, *rest = model.stages
    scored = PipelineModel(rest).transform(_category_words(products))
    names = F.array(*[F.lit(int(x)) for x in index.labels])
    suggested = F.element_at(names, F.col("prediction").cast("int") + 1)
    return scored.select(*products.columns, suggested.alias("categoria_sugerida"))


def product_category_suggestion(produto: DataFrame, categoria: DataFrame) -> DataFrame:
    """A category for every product that has no valid one.  If no product has one
    to learn from, the smallest category id is suggested."""
    known = produto.join(categoria, F.col("ID_CATEGORIA") == F.col("IDCATEGORIA"), "left_semi")
    orphans = catalog_orphans(produto, categoria)
    if known.isEmpty():
        return orphans.select("IDSK", categoria.select(F.min("IDCATEGORIA")).scalar().alias("categoria_sugerida"))
    return suggest_category(orphans, fit_category_model(known)).select("IDSK", "categoria_sugerida")


def load_catalog_csv(
    spark: SparkSession,
    categoria_path: str,
    produto_path: str,
    categoria_table: str = "categoria",
    produto_table: str = "produto",
    quarantine_table: str = "catalogo_quarentena",
) -> DataFrame:
    """Load the uploaded category and product CSV files into typed tables,
    replacing rows and schema; lines that do not fit go to a quarantine table
    with file, text and reason.  Returns the loaded product table."""
    cat_rows, cat_bad = csv_io.typed_csv_load(spark, categoria_path, CATEGORIA, "categoria")
    prod_rows, prod_bad = csv_io.typed_csv_load(spark, produto_path, PRODUTO, "produto")
    overwrite_replace_schema(cat_rows, categoria_table)
    overwrite_replace_schema(prod_rows, produto_table)
    overwrite_replace_schema(cat_bad.unionByName(prod_bad), quarantine_table)
    return spark.table(produto_table)


# ---------------------------------------------------------------- jobs


def _tables(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, "produto"), read_table(spark, data_dir, "categoria")


def product_category_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_category_join(*_tables(spark, data_dir))


def join_inner_sql_job(spark: SparkSession, data_dir: str) -> DataFrame:
    produto, categoria = _tables(spark, data_dir)
    return joins.join_inner_sql(spark, produto, categoria, PRODUCT_CATEGORY_JOIN_SPARK_SQL)


def products_above_average_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return products_above_average(read_table(spark, data_dir, "produto"))


def global_avg_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.global_avg(read_table(spark, data_dir, "produto"), "VALOR_UNITARIO", "media")


def price_report_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    path = out or output_dir(spark, "relatorio_precos")
    write_price_report(price_report(*_tables(spark, data_dir)), path)
    return csv_io.csv_scan(spark, path)


def distinct_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.distinct_rows(product_category_join(*_tables(spark, data_dir)))


def sort_collated_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product names in Portuguese dictionary order with their position."""
    names = read_table(spark, data_dir, "produto").select("IDSK", "NOME")
    keyed = names.withColumn("_k", F.collate(F.col("NOME"), "pt"))
    ordered = joins.row_positions(keyed, ["_k", "IDSK"], "posicao")
    return ordered.select("posicao", "IDSK", "NOME")


def format_currency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    produto = read_table(spark, data_dir, "produto")
    return produto.select(
        "IDSK", format_currency("CUSTO_MEDIO").alias("CUSTO_MEDIO"), format_currency("VALOR_UNITARIO").alias("VALOR_UNITARIO")
    )


def product_current_version_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_current_version(read_table(spark, data_dir, "produto"))


def catalog_orphans_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_orphans(*_tables(spark, data_dir))


def category_price_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_price_stats(*_tables(spark, data_dir))


def product_category_suggestion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_category_suggestion(*_tables(spark, data_dir))


def approx_price_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_price_quantiles(read_table(spark, data_dir, "produto"))


def product_identity_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_identity_clusters(read_table(spark, data_dir, "produto"))


def limit_rows_job(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    return limit_rows(read_table(spark, data_dir, "produto"), n)


def products_above_category_average_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return products_above_category_average(read_table(spark, data_dir, "produto"))


def product_price_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_price_changes(read_table(spark, data_dir, "produto"))


def join_with_suffixes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_with_suffixes(*_tables(spark, data_dir))


def product_price_list_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_price_list(*_tables(spark, data_dir))


def first_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five first product rows by IDSK."""
    return first_rows(read_table(spark, data_dir, "produto"), ["IDSK"], 5)


def price_scatter_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_scatter_data(*_tables(spark, data_dir))


def project_alias_job(spark: SparkSession, data_dir: str) -> DataFrame:
    produto = read_table(spark, data_dir, "produto")
    return project_alias(produto, {"NOME": "produto", "CUSTO_MEDIO": "custo_medio", "VALOR_UNITARIO": "valor_unitario"})


def rename_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    produto = read_table(spark, data_dir, "produto")
    return rename_columns(produto, {"NOME": "Produto", "CUSTO_MEDIO": "Custo Médio", "VALOR_UNITARIO": "Valor Unitário", "AUSENTE": "x"})


def align_by_position_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category names set beside product names by row position (IDSK order
    against IDCATEGORIA order), the shorter side padded with NULL."""
    produto, categoria = _tables(spark, data_dir)
    return joins.align_by_position(
        produto.select("IDSK", F.col("NOME").alias("produto")),
        categoria.select("IDCATEGORIA", F.col("NOME").alias("categoria")),
        ["IDSK"],
        ["IDCATEGORIA"],
    ).select("pos", "produto", "categoria")


# ---------------------------------------------------------------- expected results in SQL
# DuckDB statements over the tables registered as views under their own names.

PRODUCT_CATEGORY_JOIN_SQL = """
SELECT p.NOME AS produto, p.CUSTO_MEDIO AS custo_medio, p.VALOR_UNITARIO AS valor_unitario, c.NOME AS categoria
FROM produto p JOIN categoria c ON p.ID_CATEGORIA = c.IDCATEGORIA
"""

PRODUCTS_ABOVE_AVERAGE_SQL = """
SELECT * FROM produto
WHERE VALOR_UNITARIO * (SELECT count(VALOR_UNITARIO) FROM produto) > (SELECT sum(VALOR_UNITARIO) FROM produto)
"""

PRODUCT_CURRENT_VERSION_SQL = """
SELECT IDPRODUTO, IDSK, NOME, ID_CATEGORIA, CUSTO_MEDIO, VALOR_UNITARIO, versoes
FROM (SELECT *, row_number() OVER (PARTITION BY IDPRODUTO ORDER BY IDSK DESC) AS rn,
             count(*) OVER (PARTITION BY IDPRODUTO) AS versoes FROM produto)
WHERE rn = 1
"""

CATALOG_ORPHANS_SQL = """
SELECT p.*, CASE WHEN p.ID_CATEGORIA IS NULL THEN 'sem_categoria' ELSE 'categoria_inexistente' END AS motivo
FROM produto p WHERE NOT EXISTS (SELECT 1 FROM categoria c WHERE c.IDCATEGORIA = p.ID_CATEGORIA)
"""

CATEGORY_PRICE_STATS_SQL = """
SELECT c.IDCATEGORIA, c.NOME AS categoria, CAST(count(p.IDSK) AS BIGINT) AS produtos,
       min(p.VALOR_UNITARIO) AS preco_min, CAST(avg(p.VALOR_UNITARIO) AS DOUBLE) AS preco_medio,
       max(p.VALOR_UNITARIO) AS preco_max
FROM categoria c LEFT JOIN produto p ON p.ID_CATEGORIA = c.IDCATEGORIA
GROUP BY c.IDCATEGORIA, c.NOME
"""

PRODUCTS_ABOVE_CATEGORY_AVERAGE_SQL = """
SELECT p.*, CAST(g.s / g.n AS DOUBLE) AS media_categoria
FROM produto p JOIN (
  SELECT ID_CATEGORIA, sum(VALOR_UNITARIO) AS s, count(VALOR_UNITARIO) AS n
  FROM produto WHERE ID_CATEGORIA IS NOT NULL GROUP BY ID_CATEGORIA HAVING count(VALOR_UNITARIO) > 0
) g ON p.ID_CATEGORIA = g.ID_CATEGORIA
WHERE p.VALOR_UNITARIO * g.n > g.s
"""

# Exact half-away-from-zero rounding of a ratio of cents, in integer arithmetic.
PRODUCT_PRICE_CHANGES_SQL = """
WITH v AS (
  SELECT IDPRODUTO, IDSK, VALOR_UNITARIO,
         lag(VALOR_UNITARIO) OVER (PARTITION BY IDPRODUTO ORDER BY IDSK) AS valor_anterior
  FROM produto
), c AS (
  SELECT *, CAST(round(VALOR_UNITARIO * 100) AS HUGEINT) AS a, CAST(round(valor_anterior * 100) AS HUGEINT) AS b FROM v
)
SELECT IDPRODUTO, IDSK, VALOR_UNITARIO, valor_anterior,
       CASE WHEN b IS NULL OR a IS NULL OR b = 0 THEN NULL ELSE
         CAST(sign((a - b) * b) * ((2 * abs((a - b) * 10000) + abs(b)) // (2 * abs(b))) AS DOUBLE) / 100 END AS variacao
FROM c
"""

JOIN_WITH_SUFFIXES_SQL = """
SELECT p.IDSK, p.IDPRODUTO, p.NOME AS NOME_prod, p.ID_CATEGORIA, p.CUSTO_MEDIO, p.VALOR_UNITARIO,
       c.IDCATEGORIA, c.NOME AS NOME_cat
FROM produto p JOIN categoria c ON p.ID_CATEGORIA = c.IDCATEGORIA
"""

PRICE_REPORT_SQL = """
SELECT DISTINCT p.NOME AS Produto, c.NOME AS Categoria,
       CASE WHEN p.CUSTO_MEDIO IS NULL THEN NULL ELSE 'R$ ' || replace(CAST(p.CUSTO_MEDIO AS VARCHAR), '.', ',') END AS CUSTO_MEDIO,
       CASE WHEN p.VALOR_UNITARIO IS NULL THEN NULL ELSE 'R$ ' || replace(CAST(p.VALOR_UNITARIO AS VARCHAR), '.', ',') END AS VALOR_UNITARIO
FROM produto p JOIN categoria c ON p.ID_CATEGORIA = c.IDCATEGORIA
"""

GLOBAL_AVG_SQL = "SELECT CAST(avg(VALOR_UNITARIO) AS DOUBLE) AS media FROM produto"

DISTINCT_ROWS_SQL = f"SELECT DISTINCT * FROM ({PRODUCT_CATEGORY_JOIN_SQL})"

FORMAT_CURRENCY_SQL = """
SELECT IDSK,
       CASE WHEN CUSTO_MEDIO IS NULL THEN NULL ELSE 'R$ ' || replace(CAST(CUSTO_MEDIO AS VARCHAR), '.', ',') END AS CUSTO_MEDIO,
       CASE WHEN VALOR_UNITARIO IS NULL THEN NULL ELSE 'R$ ' || replace(CAST(VALOR_UNITARIO AS VARCHAR), '.', ',') END AS VALOR_UNITARIO
FROM produto
"""

PRODUCT_PRICE_LIST_SQL = """
SELECT p.NOME AS "Produto", c.NOME AS "Categoria", p.CUSTO_MEDIO AS "Custo Médio", p.VALOR_UNITARIO AS "Valor Unitário"
FROM produto p JOIN categoria c ON p.ID_CATEGORIA = c.IDCATEGORIA
ORDER BY p.IDSK LIMIT 300
"""

FIRST_ROWS_SQL = "SELECT * FROM produto ORDER BY IDSK LIMIT 5"

PRICE_SCATTER_DATA_SQL = """
SELECT c.NOME AS x, p.VALOR_UNITARIO AS y, c.NOME AS cor, p.VALOR_UNITARIO AS tamanho, p.NOME AS rotulo
FROM produto p JOIN categoria c ON p.ID_CATEGORIA = c.IDCATEGORIA
"""

PROJECT_ALIAS_SQL = "SELECT NOME AS produto, CUSTO_MEDIO AS custo_medio, VALOR_UNITARIO AS valor_unitario FROM produto"

RENAME_COLUMNS_SQL = """
SELECT IDSK, IDPRODUTO, NOME AS "Produto", ID_CATEGORIA, CUSTO_MEDIO AS "Custo Médio", VALOR_UNITARIO AS "Valor Unitário"
FROM produto
"""

ALIGN_BY_POSITION_SQL = """
WITH p AS (SELECT row_number() OVER (ORDER BY IDSK) - 1 AS pos, NOME AS produto FROM produto),
     c AS (SELECT row_number() OVER (ORDER BY IDCATEGORIA) - 1 AS pos, NOME AS categoria FROM categoria)
SELECT CAST(coalesce(p.pos, c.pos) AS BIGINT) AS pos, p.produto, c.categoria FROM p FULL JOIN c ON p.pos = c.pos
"""


# ---------------------------------------------------------------- similar names


def similar_product_names(products: DataFrame, least: Fraction = Fraction(2, 3)) -> DataFrame:
    """Pairs of product names that share at least ``least`` of their different words, to
    find duplicates, misspellings and series.

    Names that differ only in case, accents, punctuation or spaces are one name."""
    spelt = products.select("NOME").distinct().select(without_accents("NOME").alias("_nome"))
    words = F.regexp_extract_all("_nome", F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))
    names = spelt.select(words.alias("_palavras")).filter("size(_palavras) > 0").select(F.array_join("_palavras", " ").alias("nome")).distinct()
    names = names.select("nome", F.monotonically_increasing_id().alias("id"))
    names = save(names, work_folder(products.sparkSession, "similar-names"), "names")
    pairs = similar_sets(names.select("id", F.array_distinct(F.split("nome", " ")).alias("words")), least)
    both = pairs.join(names.select(F.col("id").alias("a"), F.col("nome").alias("_a")), "a").join(names.select(F.col("id").alias("b"), F.col("nome").alias("_b")), "b")
    return both.select(F.least("_a", "_b").alias("nome_a"), F.greatest("_a", "_b").alias("nome_b"), (F.col("shared") / F.col("either")).alias("similaridade"))


def similar_product_names_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return similar_product_names(read_table(spark, data_dir, "produto"))


SIMILAR_PRODUCT_NAMES_SQL = """
WITH w AS (SELECT DISTINCT regexp_extract_all(strip_accents(lower(NOME)), '[\\p{L}\\p{Nd}]+') AS p FROM produto),
n AS (SELECT DISTINCT array_to_string(p, ' ') AS nome, list_distinct(p) AS s FROM w WHERE len(p) > 0),
j AS (SELECT a.nome AS nome_a, b.nome AS nome_b, len(list_intersect(a.s, b.s)) AS i, len(a.s) + len(b.s) AS t FROM n a JOIN n b ON a.nome < b.nome)
SELECT nome_a, nome_b, i / (t - i) AS similaridade FROM j WHERE 3 * i >= 2 * (t - i)
"""
