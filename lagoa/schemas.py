"""Declared schemas of the catalog files and census output types."""

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

MONEY = DecimalType(18, 2)

CATEGORIA = StructType([StructField("IDCATEGORIA", IntegerType()), StructField("NOME", StringType())])

PRODUTO = StructType(
    [
        StructField("IDSK", LongType()),
        StructField("IDPRODUTO", LongType()),
        StructField("NOME", StringType()),
        StructField("ID_CATEGORIA", IntegerType()),
        StructField("CUSTO_MEDIO", MONEY),
        StructField("VALOR_UNITARIO", MONEY),
    ]
)

PRODUTO_COLUMNS = [f.name for f in PRODUTO.fields]
