"""Number parsing, rounding and formatting as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

YES = "SIM"
NO = "NÃO"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_whole_number(c: ColumnOrName) -> Column:
    """True when the text is one or more ASCII digits and nothing else.

    Removing every digit must leave an empty string; no regular expression is
    needed, and a trailing line break or sign does not slip through.
    """
    c = _col(c)
    return (F.length(c) > 0) & (F.translate(c, "0123456789", "") == F.lit(""))


def digits_to_long(c: ColumnOrName) -> Column:
    """The text as a bigint when it is a whole number in digits, else NULL."""
    c = _col(c)
    return F.when(is_whole_number(c), c.try_cast("bigint"))


def parse_integer(c: ColumnOrName, type_name: str = "bigint") -> Column:
    """An optionally signed integer, surrounding spaces allowed; else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast(type_name))


def parse_locale_number(c: ColumnOrName, type_name: str = "decimal(18,2)") -> Column:
    """Read Brazilian-format figures: '.' groups thousands, ',' marks decimals.

    Spaces are trimmed and a leading 'R$' and trailing '%' are dropped; what is
    left must be an optional sign, digits in which '.' may group thousands, and
    optionally ',' and decimals.  '.' is never a decimal mark, so '15.00' reads
    1500.  Anything else gives NULL.
    """
    t = F.trim(_col(c))
    t = F.trim(F.regexp_replace(t, r"^R\$", ""))
    t = F.trim(F.regexp_replace(t, r"%$", ""))
    ok = t.rlike(r"^[+-]?[0-9]+(\.[0-9]+)*(,[0-9]+)?$")
    plain = F.translate(F.regexp_replace(t, r"\.", ""), ",", ".")
    return F.when(ok, plain.try_cast(type_name))


def parse_mixed_decimal(c: ColumnOrName, type_name: str = "decimal(18,2)") -> Column:
    """Amounts written either way: with a ',' it is the decimal mark and '.'
    groups thousands ('1.234,50'); without one, '.' is the decimal mark
    ('1234.50').  Anything else gives NULL."""
    t = F.trim(_col(c))
    has_comma = F.instr(t, ",") > 0
    comma_style = F.translate(F.regexp_replace(t, r"\.", ""), ",", ".")
    normalized = F.when(has_comma, comma_style).otherwise(t)
    ok = normalized.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?$")
    return F.when(ok, normalized.try_cast(type_name))


def parse_decimal_comma(c: ColumnOrName, type_name: str = "decimal(9,2)") -> Column:
    """Digits with an optional ',' decimal part ('3,12'), else NULL."""
    t = _col(c)
    ok = t.rlike(r"^[0-9]+(,[0-9]+)?$")
    return F.when(ok, F.translate(t, ",", ".").try_cast(type_name))


def round_half_up(c: ColumnOrName, scale: int = 2) -> Column:
    """Round to ``scale`` decimals, halves away from zero.

    Spark rounds a double through its shortest decimal text, so 1.005 becomes
    1.01 and 2.675 becomes 2.68, as a person reading the printed value expects.
    """
    return F.round(_col(c), scale)


def demand_potential(residents: ColumnOrName, divisor: int = 300) -> Column:
    """Residents / divisor rounded to a whole number, halves to even, as a double."""
    return F.bround(_col(residents) / F.lit(divisor), 0).cast("double")


def classify_threshold(potential: ColumnOrName, threshold: float = 50, yes: str = YES, no: str = NO) -> Column:
    """``yes`` when the value reaches the threshold, else ``no`` (also for NULL and NaN)."""
    p = _col(potential)
    return F.when(~F.isnan(p) & (p >= F.lit(threshold)), F.lit(yes)).otherwise(F.lit(no))


def format_currency(c: ColumnOrName, symbol: str = "R$ ") -> Column:
    """Money as 'R$ 1234,50': two decimals, ',' as decimal mark, no grouping."""
    text = _col(c).cast("decimal(38,2)").cast("string")
    return F.when(_col(c).isNotNull(), F.concat(F.lit(symbol), F.translate(text, ".", ",")))
