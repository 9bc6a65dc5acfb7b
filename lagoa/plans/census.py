"""Census tracts: extracts, resident totals and language-course demand scores.

Input is ``setores_censitarios``, the statistics office's tract table as
uploaded: every measure (``v0001`` residents, ``v0002``..``v0007``) is text,
``X`` marks a suppressed tract and exact duplicate rows occur.

Demand scoring: a group's residents are the sum of ``v0001`` over its tracts
where it is a whole number in digits; the potential is residents / 300
rounded half to even, and a group is classified ``SIM`` when the potential
reaches 50.

Scale notes.  One municipality can hold a large share of all tracts.  Every
per-group sum here is a partial + final aggregate, so that share is combined
map-side; the municipality filter is pushed into the Parquet scan; the three
geographic levels are scored from one scan by tagging each tract once per
level and grouping on (level, name).
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lagoa.functions.numbers import classify_threshold, demand_potential, digits_to_long, parse_decimal_comma
from lagoa.functions.text import collapse_spaces, nfc
from lagoa.operators import aggregates
from lagoa.operators.dedup import drop_few_copies, one_row_per_key
from lagoa.operators.filters import filter_equals, filter_not_null
from lagoa.operators.ordering import sort_descending
from lagoa.session import output_dir
from lagoa.sources import csv as csv_io
from lagoa.sources.tables import overwrite_replace_schema, read_table
from lagoa.storage import save, work_folder

TRACTS = "setores_censitarios"
MUNICIPALITY = "Águas Claras do Sertão"
DIVISOR = 300
THRESHOLD = 50
LEVELS = ("NM_FCU", "NM_AGLOM", "NM_DIST")
MEASURES = ("v0001", "v0002", "v0003", "v0004", "v0005", "v0006", "v0007")
COUNT_MEASURES = ("v0001", "v0002", "v0003", "v0004", "v0007")
MEAN_MEASURES = ("v0005", "v0006")


def residents(c: str = "v0001") -> Column:
    """Residents of a tract when written as a whole number in digits, else NULL."""
    return digits_to_long(c)


def score(df: DataFrame, residents_col: str = "Residentes", divisor: int = DIVISOR, threshold: float = THRESHOLD) -> DataFrame:
    """Add Potencial (residents / divisor, halves to even) and Classificacao."""
    pot = demand_potential(residents_col, divisor)
    return df.withColumn("Potencial", pot).withColumn("Classificacao", classify_threshold("Potencial", threshold))


def municipality_tracts(tracts: DataFrame, municipality: str = MUNICIPALITY) -> DataFrame:
    """Tracts whose NM_MUN equals the name code point for code point."""
    return filter_equals(tracts, "NM_MUN", municipality)


def demand_by_level(
    tracts: DataFrame,
    level: str,
    municipality: str = MUNICIPALITY,
    divisor: int = DIVISOR,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Residents and demand score per non-NULL value of ``level`` in one
    municipality, largest first."""
    rows = municipality_tracts(tracts, municipality).filter(F.col(level).isNotNull())
    totals = aggregates.group_sum(rows, level, residents(), "Residentes")
    return sort_descending(score(totals, "Residentes", divisor, threshold), "Residentes", [level])


def _tag_levels(tracts: DataFrame, levels=LEVELS, value_cols=("v0001",)) -> DataFrame:
    """One row per tract and level with a non-NULL name: (nivel, nome, ...)."""
    tagged = F.explode(F.array(*[F.struct(F.lit(lv).alias("nivel"), F.col(lv).alias("nome")) for lv in levels]))
    return tracts.select(tagged.alias("_t"), *value_cols).select("_t.nivel", "_t.nome", *value_cols).filter(
        F.col("nome").isNotNull()
    )


def demand_all_levels(
    tracts: DataFrame, municipality: str = MUNICIPALITY, divisor: int = DIVISOR, threshold: float = THRESHOLD
) -> DataFrame:
    """Community, agglomeration and district demand of one municipality in one
    output tagged by level, from one scan and one shuffle."""
    tagged = _tag_levels(municipality_tracts(tracts, municipality))
    totals = tagged.groupBy("nivel", "nome").agg(F.sum(residents()).alias("Residentes"))
    return score(totals, "Residentes", divisor, threshold)


def census_level_lists(tracts: DataFrame, municipality: str = MUNICIPALITY) -> DataFrame:
    """Distinct communities, agglomerations and districts of one municipality."""
    tagged = _tag_levels(municipality_tracts(tracts, municipality), value_cols=())
    return tagged.select("nivel", F.col("nome").alias("valor")).distinct()


def demand_by_municipality(tracts: DataFrame, divisor: int = DIVISOR, threshold: float = THRESHOLD) -> DataFrame:
    """Tract count, suppressed count, residents and demand score per CD_MUN."""
    totals = tracts.groupBy("CD_MUN").agg(
        F.count(F.lit(1)).alias("setores"),
        F.count(F.when(F.col("v0001") == "X", 1)).alias("suprimidos"),
        F.sum(residents()).alias("Residentes"),
    )
    return score(totals, "Residentes", divisor, threshold)


def community_demand_everywhere(tracts: DataFrame, divisor: int = DIVISOR, threshold: float = THRESHOLD) -> DataFrame:
    """Demand score of every community (CD_MUN, NM_FCU) in the table."""
    totals = (
        tracts.filter(F.col("NM_FCU").isNotNull())
        .groupBy("CD_MUN", "NM_FCU")
        .agg(F.count(F.lit(1)).alias("setores"), F.sum(residents()).alias("Residentes"))
    )
    return score(totals, "Residentes", divisor, threshold)


def residents_percentiles(tracts: DataFrame, accuracy: int = aggregates.DEFAULT_ACCURACY) -> DataFrame:
    """Exact count and approximate median and 90th percentile of residents per
    tract, by state."""
    rows = tracts.select("NM_UF", residents().alias("_r")).filter(F.col("_r").isNotNull())
    return aggregates.approx_quantiles(rows, ["NM_UF"], "_r", {"p50": 0.5, "p90": 0.9}, accuracy)


def residents_medians(tracts: DataFrame) -> DataFrame:
    """Exact median of residents per tract, for the country (``NM_UF`` NULL) and each state."""
    known = tracts.select("NM_UF", residents().alias("_r"))
    level = F.explode(F.array(F.struct(F.lit("BR").alias("nivel"), F.lit(None).cast("string").alias("NM_UF")), F.struct(F.lit("UF").alias("nivel"), F.col("NM_UF"))))
    return aggregates.exact_medians(known.select(level.alias("_l"), "_r").select("_l.*", "_r"), ["nivel", "NM_UF"], "_r", count_alias="setores")


def residents_medians_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return residents_medians(read_table(spark, data_dir, TRACTS))


def _nm_mun_normal(c: str = "NM_MUN") -> Column:
    return F.lower(collapse_spaces(nfc(c)))


def municipality_name_variants(tracts: DataFrame) -> DataFrame:
    """Spellings of one municipality code that differ only in case, Unicode form
    or spaces, with their row counts.  Names are counted first (a grouped
    aggregate), so normalisation runs once per distinct spelling."""
    names = tracts.groupBy("CD_MUN", "NM_MUN").agg(F.count(F.lit(1)).alias("linhas"))
    normal = names.withColumn("nome_normal", _nm_mun_normal("NM_MUN"))
    w = Window.partitionBy("CD_MUN", "nome_normal")
    return (
        normal.withColumn("_spellings", F.count(F.lit(1)).over(w))
        .filter(F.col("_spellings") >= 2)
        .select("CD_MUN", "nome_normal", "NM_MUN", "linhas")
    )


# ---------------------------------------------------------------- typed load


def _measure_ok(c: str) -> Column:
    col = F.col(c)
    blank = col.isNull() | (col == "") | (col == "X")
    if c in MEAN_MEASURES:
        return blank | col.rlike(r"^[0-9]+(,[0-9]+)?$")
    return blank | (F.translate(col, "0123456789", "") == "")


def census_typed(tracts: DataFrame) -> DataFrame:
    """Tracts with typed measures and the reason a row is malformed (NULL when it
    is fine).  A measure too large for its type is malformed too."""
    reason = F.when(~F.col("CD_SETOR").rlike(r"^[0-9]{20}P?$"), F.lit("codigo"))
    typed = {m: (digits_to_long(m) if m in COUNT_MEASURES else parse_decimal_comma(m, "decimal(9,2)")) for m in MEASURES}
    for m in MEASURES:
        lost = typed[m].isNull() & ~F.coalesce(m, F.lit("")).isin("", "X")
        reason = reason.when(~_measure_ok(m) | lost, F.lit(f"medida:{m}"))
    keep = [c for c in tracts.columns if c not in MEASURES]
    return tracts.select(
        *keep,
        (F.coalesce(F.col("v0001"), F.lit("")) == "X").alias("suprimido"),
        *[typed[m].alias(m) for m in MEASURES],
        reason.alias("_motivo"),
        *[F.col(m).alias(f"_raw_{m}") for m in MEASURES],
    )


def valid_tracts(checked: DataFrame) -> DataFrame:
    """The well-formed rows of :func:`census_typed`, each tract once."""
    return checked.filter(F.col("_motivo").isNull()).drop("_motivo", *[f"_raw_{m}" for m in MEASURES]).distinct()


def census_typed_load(
    spark: SparkSession, tracts: DataFrame, table: str = "setores_tipados", quarantine_table: str = "setores_quarentena"
) -> DataFrame:
    """Write the typed, de-duplicated tract table (replacing it) and the
    quarantine of malformed rows with their reason; return the typed table.
    Rows with equal CD_SETOR are copies, so whole rows are compared.

    Copies go before the measures are read, and the result is saved once for both
    tables."""
    checked = save(census_typed(drop_few_copies(tracts)), work_folder(spark, "census"), "checked")
    good = checked.filter("_motivo is null").drop("_motivo", *[f"_raw_{m}" for m in MEASURES])
    bad = checked.filter(F.col("_motivo").isNotNull()).select(
        "CD_SETOR", *[F.col(f"_raw_{m}").alias(m) for m in MEASURES], F.col("_motivo").alias("motivo")
    ).distinct()
    overwrite_replace_schema(good, table)
    overwrite_replace_schema(bad, quarantine_table)
    return spark.table(table)


def course_site_plan(tracts: DataFrame, divisor: int = DIVISOR, threshold: float = THRESHOLD) -> DataFrame:
    """Where to open courses.  In each municipality the communities with enough demand
    get a site; what they leave over is pooled into agglomerations, then into districts,
    and the rest is one group for the municipality, whatever its demand.

    Tracts are added up per combination of areas first.  The rounds that follow work on
    these few rows, so a municipality with very many tracts is no burden."""
    areas = [*LEVELS, "CD_MUN"]
    sums = valid_tracts(census_typed(tracts)).groupBy("CD_MUN", *LEVELS).agg(
        F.count(F.lit(1)).alias("setores"), F.coalesce(F.sum("v0001"), F.lit(0)).alias("Residentes")
    )
    plan = sums.withColumn("nivel", F.lit(None).cast("string"))
    for area in areas:
        left = F.sum(F.when(F.col("nivel").isNull(), F.col("Residentes"))).over(Window.partitionBy("CD_MUN", *{area} - {"CD_MUN"}))
        enough = F.lit(True) if area == "CD_MUN" else F.col(area).isNotNull() & (demand_potential(left, divisor) >= threshold)
        plan = plan.withColumn("nivel", F.coalesce("nivel", F.when(enough, F.lit(area))))
    local = F.coalesce(*[F.when(F.col("nivel") == area, F.col(area)) for area in areas])
    totals = plan.groupBy("CD_MUN", "nivel", local.alias("local")).agg(F.sum("setores").alias("setores"), F.sum("Residentes").alias("Residentes"))
    return score(totals, "Residentes", divisor, threshold)


def course_site_plan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return course_site_plan(read_table(spark, data_dir, TRACTS))


TERRITORY = ("NM_UF", "CD_MUN", "NM_DIST")
TERRITORY_LEVELS = ("BR", "UF", "MUN", "DIST")


def territory_totals(tracts: DataFrame) -> DataFrame:
    """Tracts, residents, households, area and density of the country and every
    state, municipality and district.  Tracts are added up per district once; the
    wider levels are sums over districts.  Density counts only tracts whose
    residents and area are both known."""
    both = F.col("v0001").isNotNull() & F.col("AREA_KM2").isNotNull()
    sums = {
        "setores": F.count(F.lit(1)),
        "suprimidos": F.count_if("suprimido"),
        "residentes": F.sum("v0001"),
        "domicilios": F.sum("v0002"),
        "area_km2": F.sum("AREA_KM2"),
        "_residentes": F.sum(F.when(both, F.col("v0001"))),
        "_area": F.sum(F.when(both, F.col("AREA_KM2"))),
    }
    districts = valid_tracts(census_typed(tracts)).groupBy(*TERRITORY).agg(*[v.alias(k) for k, v in sums.items()])
    totals = districts.rollup(*TERRITORY).agg(F.grouping_id().alias("_nivel"), *[F.sum(k).alias(k) for k in sums])
    # The grouping id has a bit for each column that the row adds up over: 7 for the country, 0 for a district.
    level = F.element_at(F.array(*map(F.lit, TERRITORY_LEVELS)), 4 - F.bit_count("_nivel"))
    density = F.when(F.col("_area") != 0, F.col("_residentes") / F.col("_area"))
    return totals.select(level.alias("nivel"), *TERRITORY, *[k for k in sums if k[0] != "_"], density.alias("densidade"))


# ---------------------------------------------------------------- estimate


def _model_features(df: DataFrame) -> DataFrame:
    code = F.regexp_replace(F.col("CD_SETOR"), "P$", "")
    return df.withColumn("_uf", F.substring(code, 1, 2)).withColumn("_dist", F.substring(code, 1, 9)).withColumn(
        "_sit", F.coalesce(F.col("SITUACAO"), F.lit(""))
    )


MODEL_LEVELS = (("_dist", "_sit"), ("CD_MUN", "_sit"), ("_uf", "_sit"))


def fit_resident_medians(train: DataFrame, min_tracts: int = 3) -> list[DataFrame]:
    """Median residents per (district, situation), (municipality, situation) and
    (state, situation) over labelled tracts; groups under ``min_tracts`` are
    left out so the next, wider level answers for them.  Each table has one
    row per group, and the medians are merged sketches, so a hot group costs
    no more memory than a small one."""
    tables = []
    for i, keys in enumerate(MODEL_LEVELS):
        t = (
            train.groupBy(*keys)
            .agg(F.percentile_approx("_y", 0.5, 10_000).alias(f"_m{i}"), F.count(F.lit(1)).alias("_n"))
            .filter(F.col("_n") >= min_tracts)
            .drop("_n")
        )
        tables.append(t)
    return tables


def predict_residents(rows: DataFrame, train: DataFrame, tables: list[DataFrame]) -> DataFrame:
    """Attach ``_pred``: the median of the narrowest level that has one, else
    the overall median of the training tracts."""
    overall = train.select(F.percentile_approx("_y", 0.5, 10_000).cast("double")).scalar()
    out = rows
    for i, (keys, table) in enumerate(zip(MODEL_LEVELS, tables)):
        out = out.join(table, list(keys), "left")
    pred = F.coalesce(*[F.col(f"_m{i}").cast("double") for i in range(len(tables))], overall)
    return out.withColumn("_pred", F.greatest(pred, F.lit(0.0)))


def _labelled(tracts: DataFrame) -> DataFrame:
    base = _model_features(one_row_per_key(tracts, ["CD_SETOR"]))
    return base.withColumn("_y", residents().cast("double"))


def suppressed_residents_estimate(tracts: DataFrame) -> DataFrame:
    """Estimated residents of tracts whose count is suppressed ('X') or missing,
    from hierarchical medians of tracts with a known count."""
    base = _labelled(tracts)
    train = base.filter(F.col("_y").isNotNull())
    target = base.filter(F.col("v0001").isNull() | (F.col("v0001") == "X"))
    scored = predict_residents(target, train, fit_resident_medians(train))
    return scored.select("CD_SETOR", F.col("_pred").alias("residentes_estimados"))


def holdout_errors(tracts: DataFrame) -> DataFrame:
    """Mean absolute error of the model and of the training median on held-out
    labelled tracts (last code digit 0, ignoring a trailing 'P')."""
    base = _labelled(tracts).filter(F.col("_y").isNotNull())
    held = F.substring(F.regexp_replace(F.col("CD_SETOR"), "P$", ""), -1, 1) == "0"
    train = base.filter(~held)
    test = base.filter(held)
    scored = predict_residents(test, train, fit_resident_medians(train))
    median = train.select(F.percentile_approx("_y", 0.5, 10_000).cast("double")).scalar()
    return scored.agg(
        F.avg(F.abs(F.col("_y") - F.col("_pred"))).alias("mae_modelo"),
        F.avg(F.abs(F.col("_y") - median)).alias("mae_mediana"),
        F.count(F.lit(1)).alias("n"),
    )


# ---------------------------------------------------------------- extracts


def municipality_extract(
    spark: SparkSession, tracts: DataFrame, path: str, municipality: str = MUNICIPALITY, table: str = "setores_municipio"
) -> DataFrame:
    """Export one municipality's tracts as one CSV file, load the file back as
    a table (replacing it) and return that table.  Tasks share the file when it is read,
    unless a field holds a line break."""
    rows = municipality_tracts(tracts, municipality)
    csv_io.csv_extract(rows, path)
    reloaded = csv_io.read_csv_extract(spark, path, tracts.schema, multi_line=csv_io.has_line_breaks(rows))
    overwrite_replace_schema(reloaded, table)
    return spark.table(table)


def municipality_extract_all(spark: SparkSession, tracts: DataFrame, root: str) -> DataFrame:
    """Write each municipality's tracts, all eighteen columns, to its own CSV
    folder ``CD_MUN=<code>`` under ``root`` (replacing earlier output) and
    return every row read back.
    """
    csv_io.csv_folders(tracts, root, "CD_MUN", "_pasta")
    folder_schema = StructType(tracts.schema.fields + [StructField("_pasta", StringType())])
    return csv_io.read_csv_extract(spark, root, folder_schema).drop("_pasta")


def extract_folder(root: str, code: str) -> str:
    return posixpath.join(root, f"_pasta={code}")


# ---------------------------------------------------------------- jobs


def _tracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TRACTS)


def municipality_extract_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    return municipality_extract(spark, _tracts(spark, data_dir), out or output_dir(spark, "extrato_municipio"))


def census_level_lists_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return census_level_lists(_tracts(spark, data_dir))


def demand_by_community_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand_by_level(_tracts(spark, data_dir), "NM_FCU")


def demand_by_agglomeration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand_by_level(_tracts(spark, data_dir), "NM_AGLOM")


def demand_by_district_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand_by_level(_tracts(spark, data_dir), "NM_DIST")


def demand_all_levels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand_all_levels(_tracts(spark, data_dir))


def demand_by_municipality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand_by_municipality(_tracts(spark, data_dir))


def community_demand_everywhere_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return community_demand_everywhere(_tracts(spark, data_dir))


def census_typed_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return census_typed_load(spark, _tracts(spark, data_dir))


def territory_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return territory_totals(_tracts(spark, data_dir))


def residents_percentiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return residents_percentiles(_tracts(spark, data_dir))


def suppressed_residents_estimate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return suppressed_residents_estimate(_tracts(spark, data_dir))


def municipality_name_variants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return municipality_name_variants(_tracts(spark, data_dir))


def municipality_extract_all_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    return municipality_extract_all(spark, _tracts(spark, data_dir), out or output_dir(spark, "extratos_municipios"))


def filter_equals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return municipality_tracts(_tracts(spark, data_dir))


def filter_not_null_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Community totals with the NULL-community group dropped after grouping."""
    rows = municipality_tracts(_tracts(spark, data_dir))
    totals = aggregates.group_sum(rows, "NM_FCU", residents(), "Residentes")
    return filter_not_null(totals, "NM_FCU")


def group_sum_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residents per district of the municipality, NULL groups included."""
    return aggregates.group_sum(municipality_tracts(_tracts(spark, data_dir)), "NM_DIST", residents(), "Residentes")


def distinct_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.distinct_values(municipality_tracts(_tracts(spark, data_dir)), "NM_DIST", "valor")


def sort_descending_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Districts of every municipality by residents, largest first """
    totals = aggregates.group_sum(_tracts(spark, data_dir), ["CD_MUN", "NM_DIST"], residents(), "Residentes")
    return sort_descending(totals, "Residentes", ["CD_MUN", "NM_DIST"])


def demand_potential_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _tracts(spark, data_dir).select("CD_SETOR", residents().alias("Residentes"))
    return rows.select("CD_SETOR", "Residentes", demand_potential("Residentes").alias("Potencial"))


def classify_threshold_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _tracts(spark, data_dir).select("CD_SETOR", residents().alias("Residentes"))
    return score(rows).select("CD_SETOR", "Potencial", "Classificacao")


#: What the coded measures count, as column names for readers.
MEASURE_NAMES = {
    "v0001": "moradores",
    "v0002": "domicilios",
    "v0003": "domicilios_privados",
    "v0004": "domicilios_de_uso_coletivo",
    "v0005": "moradores_por_domicilio",
    "v0006": "percentual_em_domicilio_privado",
    "v0007": "domicilios_ocupados",
}


def cast_round_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Copy measures to new names as 32-bit floats rounded to 2 decimals; text
    that is not a number (after reading ',' as the decimal mark) gives NULL."""
    return df.withColumns(
        {dst: F.round(F.translate(F.col(src), ",", ".").try_cast("float"), 2) for src, dst in mapping.items()}
    )


def cast_round_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tracts = _tracts(spark, data_dir)
    return cast_round_columns(tracts, MEASURE_NAMES).select("CD_SETOR", *MEASURE_NAMES.values())


# ---------------------------------------------------------------- expected results in SQL

_DIGITS = "regexp_full_match(coalesce({c}, ''), '[0-9]+')"
_RES = f"CASE WHEN {_DIGITS.format(c='v0001')} THEN CAST(v0001 AS BIGINT) END"
_SCORE = (
    "CAST(round_even(Residentes / 300.0, 0) AS DOUBLE) AS Potencial, "
    "CASE WHEN round_even(Residentes / 300.0, 0) >= 50 THEN 'SIM' ELSE 'NÃO' END AS Classificacao"
)


def _level_sql(level: str) -> str:
    return f"""
SELECT {level}, Residentes, {_SCORE} FROM (
  SELECT {level}, CAST(sum({_RES}) AS BIGINT) AS Residentes FROM setores_censitarios
  WHERE NM_MUN = 'Águas Claras do Sertão' AND {level} IS NOT NULL GROUP BY {level})
"""


DEMAND_BY_COMMUNITY_SQL = _level_sql("NM_FCU")
DEMAND_BY_AGGLOMERATION_SQL = _level_sql("NM_AGLOM")
DEMAND_BY_DISTRICT_SQL = _level_sql("NM_DIST")

DEMAND_ALL_LEVELS_SQL = f"""
SELECT nivel, nome, Residentes, {_SCORE} FROM (
  SELECT nivel, nome, CAST(sum(r) AS BIGINT) AS Residentes FROM (
    SELECT 'NM_FCU' AS nivel, NM_FCU AS nome, {_RES} AS r FROM setores_censitarios WHERE NM_MUN = 'Águas Claras do Sertão'
    UNION ALL SELECT 'NM_AGLOM', NM_AGLOM, {_RES} FROM setores_censitarios WHERE NM_MUN = 'Águas Claras do Sertão'
    UNION ALL SELECT 'NM_DIST', NM_DIST, {_RES} FROM setores_censitarios WHERE NM_MUN = 'Águas Claras do Sertão')
  WHERE nome IS NOT NULL GROUP BY nivel, nome)
"""

CENSUS_LEVEL_LISTS_SQL = """
SELECT DISTINCT nivel, valor FROM (
  SELECT 'NM_FCU' AS nivel, NM_FCU AS valor FROM setores_censitarios WHERE NM_MUN = 'Águas Claras do Sertão'
  UNION ALL SELECT 'NM_AGLOM', NM_AGLOM FROM setores_censitarios WHERE NM_MUN = 'Águas Claras do Sertão'
  UNION ALL SELECT 'NM_DIST', NM_DIST FROM setores_censitarios WHERE NM_MUN = 'Águas Claras do Sertão')
WHERE valor IS NOT NULL
"""

DEMAND_BY_MUNICIPALITY_SQL = f"""
SELECT CD_MUN, setores, suprimidos, Residentes, {_SCORE} FROM (
  SELECT CD_MUN, count(*) AS setores, count(*) FILTER (WHERE v0001 = 'X') AS suprimidos,
         CAST(sum({_RES}) AS BIGINT) AS Residentes
  FROM setores_censitarios GROUP BY CD_MUN)
"""

COMMUNITY_DEMAND_EVERYWHERE_SQL = f"""
SELECT CD_MUN, NM_FCU, setores, Residentes, {_SCORE} FROM (
  SELECT CD_MUN, NM_FCU, count(*) AS setores, CAST(sum({_RES}) AS BIGINT) AS Residentes
  FROM setores_censitarios WHERE NM_FCU IS NOT NULL GROUP BY CD_MUN, NM_FCU)
"""

MUNICIPALITY_EXTRACT_SQL = "SELECT * FROM setores_censitarios WHERE NM_MUN = 'Águas Claras do Sertão'"

MUNICIPALITY_EXTRACT_ALL_SQL = "SELECT * FROM setores_censitarios"

MUNICIPALITY_NAME_VARIANTS_SQL = """
WITH n AS (
  SELECT CD_MUN, NM_MUN, count(*) AS linhas,
         lower(regexp_replace(trim(nfc_normalize(NM_MUN), ' '), ' +', ' ', 'g')) AS nome_normal
  FROM setores_censitarios GROUP BY CD_MUN, NM_MUN)
SELECT CD_MUN, nome_normal, NM_MUN, linhas FROM n
WHERE (CD_MUN, nome_normal) IN (SELECT CD_MUN, nome_normal FROM n GROUP BY 1, 2 HAVING count(*) >= 2)
"""

_TYPED_OK = " AND ".join(
    [f"regexp_full_match(CD_SETOR, '[0-9]{{20}}P?')"]
    + [
        f"(coalesce({m}, '') IN ('', 'X') OR regexp_full_match({m}, '{'[0-9]+(,[0-9]+)?' if m in MEAN_MEASURES else '[0-9]+'}'))"
        for m in MEASURES
    ]
)

CENSUS_TYPED_LOAD_SQL = f"""
SELECT CD_SETOR, SITUACAO, NM_UF, CD_MUN, NM_MUN, NM_DIST, NM_SUBDIST, NM_BAIRRO, NM_FCU, NM_AGLOM, AREA_KM2,
       coalesce(v0001, '') = 'X' AS suprimido,
       {", ".join(f"CASE WHEN regexp_full_match(coalesce({m}, ''), '[0-9]+') THEN CAST({m} AS BIGINT) END AS {m}" if m in COUNT_MEASURES else f"CASE WHEN regexp_full_match(coalesce({m}, ''), '[0-9]+(,[0-9]+)?') THEN CAST(replace({m}, ',', '.') AS DECIMAL(9,2)) END AS {m}" for m in MEASURES)}
FROM (SELECT DISTINCT * FROM setores_censitarios)
WHERE {_TYPED_OK}
"""

TERRITORY_TOTALS_SQL = f"""
SELECT ['DIST', 'MUN', '', 'UF', '', '', '', 'BR'][1 + grouping(NM_UF, CD_MUN, NM_DIST)] AS nivel,
       NM_UF, CD_MUN, NM_DIST, count(*) AS setores, CAST(count_if(suprimido) AS BIGINT) AS suprimidos,
       CAST(sum(v0001) AS BIGINT) AS residentes, CAST(sum(v0002) AS BIGINT) AS domicilios, sum(AREA_KM2) AS area_km2,
       sum(v0001) FILTER (AREA_KM2 IS NOT NULL) / nullif(sum(AREA_KM2) FILTER (v0001 IS NOT NULL), 0) AS densidade
FROM ({CENSUS_TYPED_LOAD_SQL}) GROUP BY ROLLUP (NM_UF, CD_MUN, NM_DIST)
"""

def _site_round(number: int, area: str) -> str:
    """Tracts without a site before this round, with the potential of their area."""
    left = f"SELECT * EXCLUDE (p) FROM r{number - 1} WHERE {LEVELS[number - 2]} IS NULL OR p < 50" if number > 1 else "SELECT * FROM t"
    return f"r{number} AS (SELECT *, round_even(sum(coalesce(v0001, 0)) OVER (PARTITION BY CD_MUN, {area}) / 300, 0) AS p FROM ({left}))"


COURSE_SITE_PLAN_SQL = f"""
WITH t AS ({CENSUS_TYPED_LOAD_SQL}), {", ".join(_site_round(i + 1, area) for i, area in enumerate((*LEVELS, "CD_MUN")))},
s AS ({" UNION ALL ".join(f"SELECT CD_MUN, '{area}' AS nivel, {area} AS local, v0001 FROM r{i + 1} WHERE {area} IS NOT NULL AND p >= {50 if area in LEVELS else -1}" for i, area in enumerate((*LEVELS, "CD_MUN")))})
SELECT CD_MUN, nivel, local, count(*) AS setores, CAST(coalesce(sum(v0001), 0) AS BIGINT) AS Residentes,
       round_even(coalesce(sum(v0001), 0) / 300, 0) AS Potencial, CASE WHEN round_even(coalesce(sum(v0001), 0) / 300, 0) >= 50 THEN 'SIM' ELSE 'NÃO' END AS Classificacao
FROM s GROUP BY CD_MUN, nivel, local
"""

RESIDENTS_MEDIANS_SQL = f"""
WITH r AS (SELECT NM_UF, {_RES} AS r FROM setores_censitarios)
SELECT 'BR' AS nivel, NULL AS NM_UF, count(r) AS setores, median(r) AS mediana FROM r
UNION ALL SELECT 'UF', NM_UF, count(r), median(r) FROM r GROUP BY NM_UF HAVING count(r) > 0
"""

FILTER_EQUALS_SQL = MUNICIPALITY_EXTRACT_SQL

FILTER_NOT_NULL_SQL = f"""
SELECT NM_FCU, CAST(sum({_RES}) AS BIGINT) AS Residentes FROM setores_censitarios
WHERE NM_MUN = 'Águas Claras do Sertão' GROUP BY NM_FCU HAVING NM_FCU IS NOT NULL
"""

GROUP_SUM_SQL = f"""
SELECT NM_DIST, CAST(sum({_RES}) AS BIGINT) AS Residentes FROM setores_censitarios
WHERE NM_MUN = 'Águas Claras do Sertão' GROUP BY NM_DIST
"""

DISTINCT_VALUES_SQL = """
SELECT DISTINCT NM_DIST AS valor FROM setores_censitarios WHERE NM_MUN = 'Águas Claras do Sertão' AND NM_DIST IS NOT NULL
"""

SORT_DESCENDING_SQL = f"""
SELECT CD_MUN, NM_DIST, CAST(sum({_RES}) AS BIGINT) AS Residentes FROM setores_censitarios
GROUP BY CD_MUN, NM_DIST ORDER BY Residentes DESC NULLS LAST, CD_MUN, NM_DIST
"""

DEMAND_POTENTIAL_SQL = f"""
SELECT CD_SETOR, {_RES} AS Residentes, CAST(round_even({_RES} / 300.0, 0) AS DOUBLE) AS Potencial FROM setores_censitarios
"""

CLASSIFY_THRESHOLD_SQL = f"""
SELECT CD_SETOR, CAST(round_even(r / 300.0, 0) AS DOUBLE) AS Potencial,
       CASE WHEN round_even(r / 300.0, 0) >= 50 THEN 'SIM' ELSE 'NÃO' END AS Classificacao
FROM (SELECT CD_SETOR, {_RES} AS r FROM setores_censitarios)
"""


def csv_extract_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """One municipality's tracts exported as one CSV file and read back as text."""
    path = out or output_dir(spark, "extrato_texto")
    csv_io.csv_extract(municipality_tracts(_tracts(spark, data_dir)), path)
    return csv_io.csv_scan(spark, path)

