"""Online store purchases exported from a spreadsheet: typing the text columns,
sales per category, customer scores and retention, and items bought together.

Every column of ``compras_loja`` arrives as text, in mixed spellings.  The
typed table has one row per order; values that cannot be read become NULL
rather than failing the load.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagoa.functions.dates import parse_day_month_year
from lagoa.functions.numbers import parse_integer, parse_mixed_decimal
from lagoa.functions.text import without_accents
from lagoa.operators.aggregates import exact_mean
from lagoa.operators.dedup import one_row_per_key
from lagoa.operators.sequences import frequent_sequences
from lagoa.operators.windows import count_below, top_k_per_group
from lagoa.sources.tables import read_table, write_partitions
from lagoa.storage import save, work_folder

PURCHASES = "compras_loja"


def discount_percent(c: str = "desconto") -> F.Column:
    """The digits of a discount such as '10%' or '20 %'; empty or NULL gives NULL."""
    digits = F.regexp_replace(F.col(c), "[ %]", "")
    return F.when(digits.rlike("^[0-9]+$"), digits.try_cast("int"))


def yes_no(c: str) -> F.Column:
    """True for 'sim'/'s', false for 'não'/'n' (any case), else NULL."""
    v = F.lower(F.trim(F.col(c)))
    return F.when(v.isin("sim", "s"), F.lit(True)).when(v.isin("não", "n"), F.lit(False))


def purchases_typed(purchases: DataFrame) -> DataFrame:
    """One row per order with amount, date, age, discount and free-shipping
    flag parsed.  Double submissions (rows equal in id_compra) collapse in a
    grouped aggregate."""
    one = one_row_per_key(purchases, ["id_compra"])
    return one.select(
        "id_compra",
        parse_integer("id_cliente", "bigint").alias("id_cliente"),
        parse_integer("idade", "int").alias("idade"),
        F.col("item_comprado").alias("item"),
        parse_mixed_decimal("valor_rs").alias("valor"),
        parse_day_month_year("data_da_compra").alias("data_compra"),
        F.upper(F.trim(F.col("estado"))).alias("estado"),
        discount_percent("desconto").alias("desconto_pct"),
        yes_no("frete_gratis").alias("frete_gratis"),
    )


def purchases_typed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchases_typed(read_table(spark, data_dir, PURCHASES))


PURCHASES_TYPED_SQL = """
WITH one AS (SELECT DISTINCT * FROM compras_loja),
t AS (SELECT *, trim(valor_rs) AS v,
             CASE WHEN contains(trim(valor_rs), ',') THEN replace(replace(trim(valor_rs), '.', ''), ',', '.') ELSE trim(valor_rs) END AS vn,
             trim(data_da_compra) AS d, replace(replace(desconto, ' ', ''), '%', '') AS dz,
             lower(trim(frete_gratis)) AS fg FROM one)
SELECT id_compra,
       CASE WHEN regexp_full_match(trim(id_cliente), '[+-]?[0-9]+') THEN CAST(trim(id_cliente) AS BIGINT) END AS id_cliente,
       CASE WHEN regexp_full_match(trim(idade), '[+-]?[0-9]+') THEN CAST(trim(idade) AS INTEGER) END AS idade,
       item_comprado AS item,
       CASE WHEN regexp_full_match(vn, '[+-]?[0-9]+(\\.[0-9]+)?') THEN CAST(vn AS DECIMAL(18,2)) END AS valor,
       CASE WHEN regexp_full_match(d, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(d, '%d/%m/%Y') AS DATE)
            WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(d, '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(d, '[0-9]{2}/[0-9]{2}/[0-9]{2}') THEN CAST(try_strptime(substr(d, 1, 6) || '20' || substr(d, 7, 2), '%d/%m/%Y') AS DATE)
       END AS data_compra,
       upper(trim(estado)) AS estado,
       CASE WHEN regexp_full_match(dz, '[0-9]+') THEN CAST(dz AS INTEGER) END AS desconto_pct,
       CASE WHEN fg IN ('sim', 's') THEN true WHEN fg IN ('não', 'n') THEN false END AS frete_gratis
FROM t
"""


def purchases_by_state_month(purchases: DataFrame) -> DataFrame:
    """Orders, revenue and mean ticket per state and month of purchase, over
    the typed purchases (orders without a readable date or state count under
    NULL).  One grouped aggregate, combined map-side."""
    typed = purchases_typed(purchases)
    return typed.groupBy("estado", F.trunc("data_compra", "month").alias("mes")).agg(
        F.count(F.lit(1)).alias("pedidos"),
        F.sum("valor").alias("receita"),
        exact_mean("valor").alias("ticket_medio"),
    )


def purchases_by_state_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchases_by_state_month(read_table(spark, data_dir, PURCHASES))


PURCHASES_BY_STATE_MONTH_SQL = f"""
SELECT estado, CAST(date_trunc('month', data_compra) AS DATE) AS mes, count(*) AS pedidos,
       sum(valor) AS receita, CAST(avg(valor) AS DOUBLE) AS ticket_medio
FROM ({PURCHASES_TYPED_SQL}) GROUP BY ALL
"""


def category_sales(purchases: DataFrame) -> DataFrame:
    """Orders and revenue per category, its spellings counted together.  Orders are
    added up per spelling first, so only distinct spellings are normalised."""
    orders = one_row_per_key(purchases.select("id_compra", "categoria", "valor_rs"), ["id_compra"])
    spelt = orders.groupBy("categoria").agg(
        F.count(F.lit(1)).alias("pedidos"), F.sum(parse_mixed_decimal("valor_rs")).alias("receita")
    )
    return (
        spelt.withColumn("categoria", without_accents("categoria"))
        .groupBy("categoria")
        .agg(F.sum("pedidos").alias("pedidos"), F.sum("receita").cast("decimal(28,2)").alias("receita"))
    )


def category_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_sales(read_table(spark, data_dir, PURCHASES))


CATEGORY_SALES_SQL = f"""
SELECT nullif(trim(regexp_replace(strip_accents(lower(c.categoria)), '\\s+', ' ', 'g')), '') AS categoria,
       count(*) AS pedidos, CAST(sum(t.valor) AS DECIMAL(28,2)) AS receita
FROM ({PURCHASES_TYPED_SQL}) t JOIN (SELECT DISTINCT id_compra, categoria FROM compras_loja) c USING (id_compra)
GROUP BY 1
"""


def customer_value_scores(purchases: DataFrame, levels: int = 5) -> DataFrame:
    """Scores from 1 to ``levels`` of how recently, how often and for how much each
    customer bought.  A score tells which fraction of all customers does worse, so
    equal customers score the same."""
    typed = purchases_typed(purchases).filter("id_cliente is not null")
    customers = typed.groupBy("id_cliente").agg(
        F.count(F.lit(1)).alias("pedidos"),
        F.coalesce(F.sum("valor"), F.lit(0)).cast("decimal(28,2)").alias("receita"),
        F.max("data_compra").alias("ultima_compra"),
    )
    customers = save(customers, work_folder(purchases.sparkSession, "customers"), "totals")
    total, newest = customers.agg(F.count(F.lit(1)), F.max("ultima_compra")).first()
    scores = {"nota_recencia": "ultima_compra", "nota_frequencia": "pedidos", "nota_valor": "receita"}
    out = customers.withColumn("dias_sem_comprar", F.date_diff(F.lit(newest), "ultima_compra"))
    for score, column in scores.items():
        out = count_below(out, column, score)
    return out.select(
        "id_cliente", "pedidos", "receita", "ultima_compra", "dias_sem_comprar",
        *[F.expr(f"int(1 + {levels} * {score} div {max(total, 1)})").alias(score) for score in scores],
    )


def customer_value_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_value_scores(read_table(spark, data_dir, PURCHASES))


CUSTOMER_VALUE_SCORES_SQL = f"""
WITH t AS (SELECT * FROM ({PURCHASES_TYPED_SQL}) WHERE id_cliente IS NOT NULL),
c AS (SELECT id_cliente, count(*) AS pedidos, CAST(coalesce(sum(valor), 0) AS DECIMAL(28,2)) AS receita, max(data_compra) AS ultima_compra
      FROM t GROUP BY id_cliente)
SELECT id_cliente, pedidos, receita, ultima_compra,
       CAST((SELECT max(data_compra) FROM t) - ultima_compra AS INTEGER) AS dias_sem_comprar,
       CAST(1 + 5 * (rank() OVER (ORDER BY ultima_compra NULLS FIRST) - 1) // count(*) OVER () AS INTEGER) AS nota_recencia,
       CAST(1 + 5 * (rank() OVER (ORDER BY pedidos) - 1) // count(*) OVER () AS INTEGER) AS nota_frequencia,
       CAST(1 + 5 * (rank() OVER (ORDER BY receita) - 1) // count(*) OVER () AS INTEGER) AS nota_valor
FROM c
"""


def customer_retention(purchases: DataFrame) -> DataFrame:
    """Of the customers who first bought in a month, how many bought in each month
    since.  A customer becomes a set of months, which Spark combines map-side; the
    tables after that have one row per pair of months."""
    dated = purchases_typed(purchases).filter("id_cliente is not null and data_compra is not null")
    months = dated.groupBy("id_cliente").agg(F.collect_set(F.trunc("data_compra", "month")).alias("_meses"))
    active = months.select(F.array_min("_meses").alias("coorte"), F.explode("_meses").alias("mes"))
    active = active.groupBy("coorte", "mes").agg(F.count(F.lit(1)).alias("ativos"))
    newest = active.select(F.max("mes")).scalar()
    cohorts = active.filter("mes = coorte").select("coorte", F.col("ativos").alias("clientes"))
    grid = cohorts.select("*", F.explode(F.sequence("coorte", newest, F.expr("interval 1 month"))).alias("mes"))
    ativos = F.coalesce("ativos", F.lit(0))
    return grid.join(active, ["coorte", "mes"], "left").select(
        "coorte",
        F.months_between("mes", "coorte").cast("int").alias("meses"),
        "clientes",
        ativos.alias("ativos"),
        (ativos / F.col("clientes")).alias("retencao"),
    )


def customer_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_retention(read_table(spark, data_dir, PURCHASES))


CUSTOMER_RETENTION_SQL = f"""
WITH t AS (SELECT DISTINCT id_cliente, CAST(date_trunc('month', data_compra) AS DATE) AS mes FROM ({PURCHASES_TYPED_SQL})
           WHERE id_cliente IS NOT NULL AND data_compra IS NOT NULL),
f AS (SELECT id_cliente, min(mes) AS coorte FROM t GROUP BY id_cliente),
c AS (SELECT coorte, count(*) AS clientes FROM f GROUP BY coorte),
g AS (SELECT coorte, clientes, unnest(range(0, 1 + date_diff('month', coorte, (SELECT max(mes) FROM t)))) AS meses FROM c),
a AS (SELECT coorte, date_diff('month', coorte, mes) AS meses, count(*) AS ativos FROM t JOIN f USING (id_cliente) GROUP BY ALL)
SELECT coorte, CAST(meses AS INTEGER) AS meses, clientes, coalesce(ativos, 0) AS ativos, coalesce(ativos, 0) / clientes AS retencao
FROM g LEFT JOIN a USING (coorte, meses)
"""


def item_companions(purchases: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` other items that most customers of an item also bought.

    Each customer's different items are matched once per pair of names.  The
    matches are counted before they are shuffled, so what moves is bounded by the
    pairs of items in the shop's range and not by customers; adaptive execution
    splits the matching of customers with very many items."""
    typed = purchases_typed(purchases).filter("id_cliente is not null and item is not null")
    bought = save(typed.select("id_cliente", "item").distinct(), work_folder(purchases.sparkSession, "companions"), "bought")
    other = bought.select(F.col("id_cliente").alias("_cliente"), F.col("item").alias("companheiro"))
    both = bought.join(other, (F.col("id_cliente") == F.col("_cliente")) & (F.col("item") < F.col("companheiro")))
    counted = both.groupBy("item", "companheiro").agg(F.count(F.lit(1)).alias("clientes"))
    ways = F.array(F.struct("item", "companheiro"), F.struct(F.col("companheiro").alias("item"), F.col("item").alias("companheiro")))
    ranked = top_k_per_group(
        counted.select("clientes", F.inline(ways)), ["item"], [F.desc("clientes"), F.asc("companheiro")], k, "posicao"
    )
    buyers = bought.groupBy("item").agg(F.count(F.lit(1)).alias("_compradores"))
    return ranked.join(buyers, "item").select(
        "item", "posicao", "companheiro", "clientes", (F.col("clientes") / F.col("_compradores")).alias("confianca")
    )


def item_companions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_companions(read_table(spark, data_dir, PURCHASES))


ITEM_COMPANIONS_SQL = f"""
WITH b AS (SELECT DISTINCT id_cliente, item FROM ({PURCHASES_TYPED_SQL}) WHERE id_cliente IS NOT NULL AND item IS NOT NULL),
p AS (SELECT a.item, o.item AS companheiro, count(*) AS clientes FROM b a JOIN b o ON a.id_cliente = o.id_cliente AND a.item <> o.item GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY item ORDER BY clientes DESC, companheiro) AS posicao FROM p)
SELECT item, CAST(posicao AS INTEGER) AS posicao, companheiro, clientes, clientes / n AS confianca
FROM r JOIN (SELECT item, count(*) AS n FROM b GROUP BY item) USING (item) WHERE posicao <= 5
"""


def purchase_sequences(purchases: DataFrame, least_customers: int = 3, least_share: float = 0.01) -> DataFrame:
    """Items that at least ``least_customers`` and ``least_share`` of all customers bought
    one after the other, on different days: what to offer next."""
    dated = purchases_typed(purchases).filter("id_cliente is not null and data_compra is not null")
    dated = save(dated.select("id_cliente", "item", "data_compra"), work_folder(purchases.sparkSession, "purchases"), "dated")
    customers = dated.agg(F.count_distinct("id_cliente")).first()[0]
    least = max(least_customers, math.ceil(customers * Fraction(str(least_share))))
    found = frequent_sequences(dated, "id_cliente", "item", "data_compra", least)
    return found.select("itens", F.col("donos").alias("clientes"), (F.col("donos") / customers).alias("suporte"))


def purchase_sequences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchase_sequences(read_table(spark, data_dir, PURCHASES))


#: Customers that a sketch keeps, as a power of two: up to so many are counted exactly,
#: beyond that errors of a count stay near 1 %.
SKETCH_SIZE = 14


def add_to_customer_sketches(purchases: DataFrame, table: str) -> DataFrame:
    """Add purchases to ``table``, which has a sketch of the customers of each state and
    month, and return it.

    Only the months with new purchases are read and written.  A sketch is a set, so the
    same purchases can be added again without harm."""
    spark = purchases.sparkSession
    typed = purchases_typed(purchases).filter("id_cliente is not null and data_compra is not null and estado is not null")
    new = typed.groupBy("estado", F.trunc("data_compra", "month").alias("mes")).agg(F.theta_sketch_agg("id_cliente", SKETCH_SIZE).alias("clientes"))
    new = save(new.select("estado", "clientes", "mes"), folder := work_folder(spark, "customer-sketches"), "new")
    if spark.catalog.tableExists(table):
        old = spark.table(table).join(new.select("mes").distinct(), "mes", "left_semi").select("estado", "clientes", "mes")
        both = new.unionByName(old).groupBy("estado", "mes").agg(F.theta_union_agg("clientes", SKETCH_SIZE).alias("clientes"))
        new = save(both.select("estado", "clientes", "mes"), folder, "merged")
    write_partitions(new, table, "mes")
    return spark.table(table)


def customers_shared_between_states(sketches: DataFrame) -> DataFrame:
    """About how many customers bought in both of two states, for every pair that shares
    any, from their sketches.  The purchases aren't read; there is a row per state."""
    states = sketches.groupBy("estado").agg(F.theta_union_agg("clientes", SKETCH_SIZE).alias("_s"))
    states = states.select("estado", "_s", F.theta_sketch_estimate("_s").alias("clientes"))
    states = save(states, work_folder(sketches.sparkSession, "shared-customers"), "states")
    other = states.select(*(F.col(c).alias(f"{c}_b") for c in states.columns))
    pairs = states.withColumnsRenamed({"estado": "estado_a", "clientes": "clientes_a"}).join(other, F.col("estado_a") < F.col("estado_b"))
    shared = F.theta_sketch_estimate(F.theta_intersection("_s", "_s_b"))
    return pairs.select("estado_a", "estado_b", "clientes_a", "clientes_b", shared.alias("em_comum")).filter("em_comum > 0")


def customers_shared_between_states_job(spark: SparkSession, data_dir: str, table: str = "clientes_por_estado") -> DataFrame:
    return customers_shared_between_states(add_to_customer_sketches(read_table(spark, data_dir, PURCHASES), table))


#: Exact counts, for comparison.
CUSTOMERS_SHARED_BETWEEN_STATES_SQL = f"""
WITH c AS (SELECT DISTINCT estado, id_cliente FROM ({PURCHASES_TYPED_SQL}) WHERE id_cliente IS NOT NULL AND data_compra IS NOT NULL AND estado IS NOT NULL),
n AS (SELECT estado, count(*) AS n FROM c GROUP BY estado),
p AS (SELECT a.estado AS estado_a, b.estado AS estado_b, count(*) AS em_comum FROM c a JOIN c b ON a.id_cliente = b.id_cliente AND a.estado < b.estado GROUP BY ALL)
SELECT estado_a, estado_b, a.n AS clientes_a, b.n AS clientes_b, em_comum FROM p JOIN n a ON a.estado = estado_a JOIN n b ON b.estado = estado_b
"""
