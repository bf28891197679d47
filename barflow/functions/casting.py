"""The bar cast: raw text fields to typed bar columns.

Feeds deliver every field as text in several spellings (``57.230000``,
``57.23``, ``57.2``, ``NaN``, ``NA``, ``null``, empty).  These expressions
accept exactly the spellings a price feed uses and give NULL for anything
else, so no cast can fail under ANSI mode.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.schemas import PRICE_MEASURES, REJECT_ORDER

# A calendar date YYYY-MM-DD, alone or followed by a space or T and a time of day.
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]*)?)?)?$"

# Characters a decimal number may use; the cast itself then checks their order.
_NUMBER_CHARS = "0123456789+-.eE"
_WHITESPACE = " \t\r\n\f"


def _strip(c: Column) -> Column:
    return F.btrim(c, F.lit(_WHITESPACE))


def _only(c: Column, chars: str) -> Column:
    """True when every character of ``c`` is one of ``chars`` (and ``c`` is not empty)."""
    return (F.length(c) > 0) & (F.translate(c, chars, "") == F.lit(""))


def parse_price(c: Column) -> Column:
    """Text to double: the decimal number it spells, NaN for ``NaN``, else NULL.

    Only digits, sign, point and exponent are accepted, so spellings such as
    ``Infinity``, ``1d`` or hexadecimal never pass; white space around is ignored.
    The checks are character translations rather than regular expressions,
    because the optimizer may evaluate them again when it pushes a filter down.
    """
    t = _strip(c)
    return (
        F.when(t == F.lit("NaN"), F.lit(float("nan")))
        .when(_only(t, _NUMBER_CHARS), t.try_cast("double"))
        .otherwise(F.lit(None).cast("double"))
    )


def parse_volume(c: Column) -> Column:
    """Text to bigint: a whole number, optionally followed by a point and zeros; else NULL."""
    t = _strip(c)
    whole = F.substring_index(t, ".", 1)
    fraction_is_zero = F.translate(F.substring(t, F.length(whole) + 2, 1 << 20), "0", "") == F.lit("")
    return F.when(_only(whole, "0123456789+-") & fraction_is_zero, whole.try_cast("bigint")).otherwise(
        F.lit(None).cast("bigint")
    )


def parse_date(c: Column) -> Column:
    """Text to date: a real ``YYYY-MM-DD`` day, optionally with a time; else NULL."""
    return F.when(c.rlike(_DATE), F.substring(c, 1, 10).try_cast("date")).otherwise(
        F.lit(None).cast("date")
    )


def cast_bars(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Type the eight text fields of ``raw`` as bar columns, carrying ``keep`` in front.

    The typed fields come out of a one-row ``inline`` generator.  A filter on
    them (completeness, rejects) then stays above the generator; without it
    the optimizer copies every parse into the pushed-down filter and each
    field is parsed twice.  ``StockName`` and ``keep`` pass beside the
    generator, so filters on them still reach the scan.
    """
    typed = F.struct(
        parse_date(F.col("Date")).alias("Date"),
        *[parse_price(F.col(m)).alias(m) for m in PRICE_MEASURES],
        parse_volume(F.col("Volume")).alias("Volume"),
    )
    return raw.select(*[F.col(c) for c in keep], F.col("StockName"), F.inline(F.array(typed)))


def is_unusable(name: str) -> Column:
    """True when typed column ``name`` is NULL, or NaN for a price."""
    c = F.col(name)
    if name in PRICE_MEASURES:
        return c.isNull() | F.isnan(c)
    return c.isNull()


def first_unusable_field() -> Column:
    """Name of the first unusable typed field in reporting order, or NULL."""
    expr = F.lit(None).cast("string")
    for name in reversed(REJECT_ORDER):
        expr = F.when(is_unusable(name), F.lit(name)).otherwise(expr)
    return expr


def is_complete() -> Column:
    """True when no bar column is NULL and no price is NaN."""
    cond = F.lit(True)
    for name in REJECT_ORDER:
        cond = cond & ~is_unusable(name)
    return cond
