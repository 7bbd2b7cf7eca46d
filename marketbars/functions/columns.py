"""Column expressions: symbols, times, numbers, signals and report text.

Every function takes and returns `Column`s built from Spark's own
functions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketbars import schemas

# A decimal number as text: optional sign, digits with an optional point,
# optional exponent. Blanks around it are trimmed first.
NUMERIC_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# An ISO date-time: date, T or space, hours and minutes, optional seconds
# with an optional fraction, optional Z or +hh:mm / -hh:mm.
ISO_DATETIME = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}):([0-9]{2})"
    r"(:([0-9]{2})(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def display_symbol(exchange_symbol: Column | str) -> Column:
    """`QIRNUSDT` -> `QIRN/USDT`.

    A slash goes before a final `USDT` only when a letter or digit precedes
    it, so a display symbol is left unchanged and applying this twice is the
    same as once.
    """
    return F.regexp_replace(_col(exchange_symbol), r"([A-Za-z0-9])USDT\z", "$1/USDT")


def finite_double(text: Column | str) -> Column:
    """Text holding a decimal number -> DOUBLE; NULL when it is not one.

    Blanks around the number are trimmed. Only digits, signs, a point and
    an exponent mark are allowed, so suffixes (`1.5d`), hex and words are
    refused; NaN, infinities and numbers outside the double range give NULL.
    """
    t = F.trim(_col(text))
    d = t.try_cast("double")
    plain = F.translate(t, "0123456789+-.eE", "") == ""
    return F.when(plain & ~F.isnan(d) & (F.abs(d) < F.lit(float("inf"))), d)


def parse_iso_utc(text: Column | str) -> Column:
    """ISO date-time text -> TIMESTAMP; NULL when the text is not one.

    `yyyy-MM-dd`, `T` or a space, `HH:mm`, optional `:ss` with an optional
    fraction, optional `Z` or `+hh:mm` / `-hh:mm`; no offset means UTC. The
    strict pattern is checked once; missing seconds and a missing offset
    are then filled in, so the result never depends on the session zone.
    """
    t = _col(text)
    with_seconds = F.when(F.substring(t, 17, 1) == ":", t).otherwise(
        F.concat(F.substring(t, 1, 16), F.lit(":00"), F.substring(t, 17, 1 << 20)))
    has_zone = t.endswith("Z") | F.substring(t, -6, 1).isin("+", "-")
    zoned = F.when(has_zone, with_seconds).otherwise(F.concat(with_seconds, F.lit("Z")))
    return F.when(t.rlike(ISO_DATETIME), zoned.try_cast("timestamp"))


def iso_utc_text(ts: Column | str) -> Column:
    """TIMESTAMP -> `yyyy-MM-ddTHH:mm:ss` in UTC (needs a UTC session)."""
    return F.date_format(_col(ts), "yyyy-MM-dd'T'HH:mm:ss")


def epoch_ms_to_iso(ms: Column | str) -> Column:
    """Epoch milliseconds -> `yyyy-MM-ddTHH:mm:ss` in UTC, milliseconds dropped."""
    return iso_utc_text(F.timestamp_millis(_col(ms)))


def pct_change(current: Column, previous: Column) -> Column:
    """`(current / previous - 1) * 100`; 0 when there is no previous value or it is 0."""
    return F.coalesce((F.try_divide(current, previous) - 1) * 100, F.lit(0.0))


def expected_change_pct(current: Column | str, predicted: Column | str) -> Column:
    """`(predicted - current) / current * 100`; NULL when current is 0."""
    cur = _col(current)
    return F.try_divide(_col(predicted) - cur, cur) * 100


def trading_signal(
    change_pct: Column | str,
    strong: float = schemas.STRONG_THRESHOLD,
    weak: float = schemas.WEAK_THRESHOLD,
) -> Column:
    """Five-level signal of an unrounded expected change; NULL for NULL."""
    c = _col(change_pct)
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(c > strong, "STRONG BUY")
        .when(c > weak, "BUY")
        .when(c < -strong, "STRONG SELL")
        .when(c < -weak, "SELL")
        .otherwise("HOLD")
    )


def round_half_up(x: Column | str, places: int = 2) -> Column:
    """Round a double half away from zero at `places` decimals via a decimal.

    Going through DECIMAL(38, 12) rounds the decimal text of the value, not
    its binary expansion, so 2.675 gives 2.68. Magnitudes beyond the
    decimal's range are rounded as doubles.
    """
    v = _col(x)
    exact = F.round(v.try_cast("decimal(38,12)"), places).cast("double")
    return F.coalesce(exact, F.round(v, places))


def money_text(x: Column | str) -> Column:
    """`42100.25` -> `$42,100.25`; NULL stays NULL."""
    v = _col(x)
    return F.when(v.isNotNull(), F.format_string("$%,.2f", round_half_up(v, 2)))


def signed_percent_text(x: Column | str) -> Column:
    """`0.4712` -> `+0.47%`; NULL stays NULL."""
    v = _col(x)
    return F.when(v.isNotNull(), F.format_string("%+.2f%%", round_half_up(v, 2)))
