"""Column expressions shared by the operators. All are Spark built-ins, so they stay
inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The exact text form of an order time; hours 00-23, minutes and seconds 00-59.
ORDER_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"

# White space for text clean-up: ASCII white space plus every Unicode space separator,
# which includes the no-break space.
WHITE_SPACE = r"[\s\p{Z}]"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_order_time(col) -> Column:
    """Text to timestamp_ntz when it is exactly `yyyy-MM-dd HH:mm:ss` with a real date
    and time, else NULL. The pattern fixes the layout and field ranges; the cast then
    rejects impossible dates such as 30 February. Independent of the session time zone.
    """
    c = _c(col)
    return F.when(c.rlike(ORDER_TIME_PATTERN), c.try_cast("timestamp_ntz"))


def coerce_timestamp_expr(col) -> Column:
    """Lenient parse of date or timestamp text; values that do not parse become NULL."""
    c = _c(col)
    return F.coalesce(parse_order_time(c), c.try_cast("timestamp_ntz"))


def coerce_timestamp(df, col: str):
    """Parse a text column to timestamp_ntz in place; bad values become NULL and the
    row stays. A column that is absent, or already a timestamp, is left as it is."""
    if col not in df.columns:
        return df
    if isinstance(df.schema[col].dataType, (T.TimestampNTZType, T.TimestampType)):
        return df.withColumn(col, F.col(col).cast("timestamp_ntz"))
    return df.withColumn(col, coerce_timestamp_expr(F.col(col)))


def squash_space(col) -> Column:
    """Trim white space (no-break space included) and make inner runs single spaces."""
    return F.trim(F.regexp_replace(_c(col), WHITE_SPACE + "+", " "))


def canonical_city(col) -> Column:
    """Customer city as typed to Dubai, Abu Dhabi or Sharjah, else NULL. Matching ignores
    case and white space; `Dubayy` is a spelling of Dubai."""
    key = F.lower(squash_space(col))
    return (
        F.when(key.isin("dubai", "dubayy"), F.lit("Dubai"))
        .when(key == "abu dhabi", F.lit("Abu Dhabi"))
        .when(key == "sharjah", F.lit("Sharjah"))
    )


def canonical_payment(col) -> Column:
    """Payment status to Paid, Failed or Refunded ignoring case and surrounding space,
    else NULL."""
    key = F.lower(F.trim(F.regexp_replace(_c(col), "^" + WHITE_SPACE + "+|" + WHITE_SPACE + "+$", "")))
    return (
        F.when(key == "paid", F.lit("Paid"))
        .when(key == "failed", F.lit("Failed"))
        .when(key == "refunded", F.lit("Refunded"))
    )


def round_half_up(col, places: int = 2) -> Column:
    """Round half up on the decimal value, as money is rounded. Doubles are rounded
    through decimal(38,10) so that 1.005 rounds to 1.01."""
    c = _c(col)
    return F.round(c.cast("decimal(38,10)"), places)


def format_id(prefix: str, n, width: int) -> Column:
    """`prefix` and `n` zero-padded to at least `width` digits; longer numbers are
    kept whole, never truncated."""
    return F.format_string(f"{prefix}%0{width}d", _c(n).cast("long"))


def format_kpi(col, places: int = 2) -> Column:
    """Thousands separators and `places` decimals, rounding half up; NULL stays NULL."""
    return F.format_number(round_half_up(col, places).cast("double"), places)


def format_time(col, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Timestamp or date to text."""
    return F.date_format(_c(col), fmt)


def shift_minutes(col, minutes) -> Column:
    """Add whole minutes to a timestamp."""
    return F.timestamp_add("MINUTE", _c(minutes), _c(col))


def minutes_between(start, end) -> Column:
    """Whole minutes from `start` to `end`."""
    return F.timestamp_diff("MINUTE", _c(start), _c(end))


def date_spine(start, end) -> Column:
    """Array of consecutive days from `start` to `end`, both inclusive; explode it."""
    return F.sequence(_c(start), _c(end), F.expr("INTERVAL 1 DAY"))


def clamp(col, lo, hi) -> Column:
    """Clip to [lo, hi]; NULL stays NULL (greatest/least would skip it)."""
    c = _c(col)
    return F.when(c.isNotNull(), F.least(F.greatest(c, F.lit(lo)), F.lit(hi)))


def discounted_price(price, pct) -> Column:
    """Price × (1 − pct/100) in decimal arithmetic, rounded half up to cents."""
    p = _c(price).cast("decimal(18,2)")
    d = _c(pct).cast("decimal(12,6)")
    return F.round(p * (F.lit(100) - d) * F.lit(0.01).cast("decimal(3,2)"), 2)


def replace_where(col, cond, value) -> Column:
    """`value` where `cond` holds, else the column unchanged."""
    return F.when(cond, value).otherwise(_c(col))
