"""Column expressions shared by the operators. All are built-in Spark expressions (codegen, no Python)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FLOAT_TYPES = (T.FloatType, T.DoubleType)
NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
                 T.DecimalType)
INTEGRAL_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
NESTED_TYPES = (T.ArrayType, T.MapType, T.StructType, T.BinaryType)


def q(name: str) -> str:
    """Backtick-quote a column name so spaces, dots and punctuation in headers are safe."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    return F.col(q(name))


def dtype_of(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def is_missing(df: DataFrame, name: str) -> Column:
    """A cell is missing when it is null or, in a floating column, NaN."""
    c = col(name)
    if isinstance(dtype_of(df, name), FLOAT_TYPES):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def present_value(df: DataFrame, name: str) -> Column:
    """The cell's value, or null when the cell is missing (null or NaN)."""
    return F.when(~is_missing(df, name), col(name))


def ratio_half_up(num: Column, den: Column, scale: int = 2) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` decimals, exactly, as a double.

    Both operands are whole numbers (counts, sums of integers, or amounts in cents). The rounding
    is done in integer arithmetic, so x.xx5 always rounds up whatever its binary form; the result
    is null when ``den`` is zero or either side is null. ``den`` must not be negative.
    """
    factor = 10 ** scale
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    a = F.abs(n) * (2 * factor) + d
    b = F.when(d != 0, d * 2)
    rounded = ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")  # exact floor(a / b)
    return (F.signum(n) * rounded).cast("double") / float(factor)


def money_ratio_half_up(amount: Column, den: Column, scale: int = 2, amount_scale: int = 2) -> Column:
    """``amount / den`` rounded half up to ``scale`` decimals, for a decimal money ``amount``.

    The amount is taken in its smallest unit (cents for two decimals), so the ratio of whole
    numbers is rounded exactly by :func:`ratio_half_up`.
    """
    units = (amount * (10 ** amount_scale)).cast("decimal(38,0)")
    return ratio_half_up(units, den.cast("decimal(38,0)") * (10 ** amount_scale), scale)


def plain_double_text(c: Column) -> Column:
    """Text of a double in plain decimal notation (no exponent), shortest round-trip digits.

    Spark renders doubles with an exponent outside [1e-3, 1e7) ('1.0E7'); this moves the decimal
    point instead ('10000000.0', '0.0001'). Whole values keep a trailing '.0'.
    """
    s = c.cast("string")
    neg = F.startswith(s, F.lit("-"))
    body = F.when(neg, F.substring(s, 2, 1000)).otherwise(s)
    mant = F.substring_index(body, "E", 1)
    exp = F.substring_index(body, "E", -1).cast("int")
    digits = F.regexp_replace(mant, r"\.", "")  # mantissa always has one digit before the point
    ndig = F.length(digits)
    # exponent >= 0: point moves right by exp places
    int_len = exp + 1
    padded = F.rpad(digits, F.greatest(ndig, int_len), "0")
    frac_pos = F.substring(padded, int_len + 1, 1000)
    pos_text = F.concat(F.substring(padded, 1, int_len), F.lit("."),
                        F.when(F.length(frac_pos) == 0, F.lit("0")).otherwise(frac_pos))
    # exponent < 0: leading zeros after the point
    neg_digits = F.regexp_replace(digits, "0+$", "")
    neg_text = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1),
                        F.when(F.length(neg_digits) == 0, F.lit("0")).otherwise(neg_digits))
    sci = F.when(exp >= 0, pos_text).otherwise(neg_text)
    plain = F.when(F.instr(body, "E") > 0, sci).otherwise(body)
    special = s.isin("NaN", "Infinity", "-Infinity")
    return F.when(c.isNull(), F.lit(None)).when(special, s) \
        .otherwise(F.concat(F.when(neg, F.lit("-")).otherwise(F.lit("")), plain))


def value_text(df: DataFrame, name: str) -> Column:
    """A cell as text for frequency tables: strings as stored, integers in digits, doubles plain."""
    dt = dtype_of(df, name)
    c = col(name)
    if isinstance(dt, T.StringType):
        return c
    if isinstance(dt, FLOAT_TYPES):
        return plain_double_text(c.cast("double"))
    return c.cast("string")
