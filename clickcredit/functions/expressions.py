"""Reusable column expressions.

Everything here returns a :class:`~pyspark.sql.Column` built from
``pyspark.sql.functions`` so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Media counted as paid traffic, as the reports list them.
PAID_MEDIA = ("cpc", "cpm", "cpa", "youtube", "cpp", "tg", "social")
#: Sources kept by the paid-source summary.
PAID_SOURCES = ("vk", "yandex")
#: CRM pipeline status of a won deal.
WON_STATUS = 142
#: Closing reason "successful sale".
SALE_REASON = "Успешная продажа"
#: Closing reason "successfully completed".
COMPLETED_REASON = "Успешно реализовано"

UTM_KEY = ("utm_source", "utm_medium", "utm_campaign")
SESSION_KEY = ("source", "medium", "campaign")

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# --- predicates -------------------------------------------------------------

def is_paid(medium: str | Column = "medium", media: Sequence[str] = PAID_MEDIA,
            any_case: bool = False) -> Column:
    """Medium is in the paid list; ``any_case`` lower-cases it first (no trimming)."""
    m = col(medium)
    return (F.lower(m) if any_case else m).isin(list(media))


def reason_or_status(reason: str | Column = "closing_reason",
                     status: str | Column = "status_id") -> Column:
    """Purchase under campaign performance: 'successfully completed' or status 142.

    Three-valued: null when the reason is null and the status is not 142.
    """
    return (col(reason) == F.lit(COMPLETED_REASON)) | (col(status) == F.lit(WON_STATUS))


def paid_amount(amount: str | Column = "amount") -> Column:
    """Purchase under the funnel reports: an amount that is non-null and not 0."""
    return col(amount).isNotNull() & (col(amount) != 0)


def successful_sale(reason: str | Column = "closing_reason") -> Column:
    """Purchase under first-touch LTV: reason is exactly 'successful sale' (null gives false)."""
    return F.coalesce(col(reason) == F.lit(SALE_REASON), F.lit(False))


def status_won(status: str | Column = "status_id") -> Column:
    return col(status) == F.lit(WON_STATUS)


# --- dates and times ---------------------------------------------------------

def day_key(c: str | Column) -> Column:
    """ISO day as text, ``yyyy-MM-dd``."""
    return F.date_format(col(c), "yyyy-MM-dd")


def weekday_label(day: str | Column) -> Column:
    """Lower-case English weekday right-padded to 9 characters (``'monday   '``)."""
    return F.rpad(F.lower(F.date_format(col(day), "EEEE")), 9, " ")


def week_of_month(day: str | Column) -> Column:
    """'1' for days 1-7, '2' for 8-14, ... '5' for 29-31."""
    return (F.floor((F.dayofmonth(col(day)) - 1) / 7) + 1).cast("string")


def month_label(day: str | Column) -> Column:
    """Capitalised English month right-padded to 9 characters (``'June     '``)."""
    return F.rpad(F.date_format(col(day), "MMMM"), 9, " ")


def week_start(c: str | Column) -> Column:
    """The Monday on or before the date of ``c``."""
    return F.date_trunc("week", col(c)).cast("date")


def epoch_micros(c: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a zoneless timestamp, independent of any zone."""
    c = col(c)
    return (F.unix_date(c.cast("date")).cast("long") * _MICROS_PER_DAY
            + F.hour(c).cast("long") * _MICROS_PER_HOUR
            + F.minute(c).cast("long") * 60_000_000
            + (F.date_part(F.lit("SECOND"), c) * 1_000_000).cast("long"))


def whole_days(start: str | Column, end: str | Column) -> Column:
    """Whole 24-hour periods in ``end - start``, truncated toward zero."""
    diff = epoch_micros(end) - epoch_micros(start)
    return F.when(diff >= 0, F.floor(diff / _MICROS_PER_DAY)).otherwise(
        -F.floor(-diff / _MICROS_PER_DAY)).cast("long")


def hours_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in hours, with fractions."""
    return (epoch_micros(end) - epoch_micros(start)) / F.lit(float(_MICROS_PER_HOUR))


def days_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in days, with fractions."""
    return (epoch_micros(end) - epoch_micros(start)) / F.lit(float(_MICROS_PER_DAY))


# --- arithmetic ---------------------------------------------------------------

def rounded_ratio(num: str | Column, den: str | Column, scale: int = 2,
                  factor: int = 1) -> Column:
    """``factor * num / den`` rounded half away from zero to ``scale`` places.

    The rounding is done in exact integer arithmetic on decimals (``div``), so
    a ratio like 23/160*100 = 14.375 gives 14.38 rather than the 14.37 a double
    would give.  Returned as a double; null when an input is null or the
    denominator is 0.
    """
    n = col(num).cast("decimal(38,0)")
    d = col(den).cast("decimal(38,0)")
    unit = 10 ** scale
    twice = F.lit(2 * factor * unit).cast("decimal(20,0)")
    magnitude = F.call_function("div", F.abs(n) * twice + F.abs(d), F.abs(d) * 2)
    signed = F.when((n < 0) != (d < 0), -magnitude).otherwise(magnitude)
    return F.when(d.isNull() | n.isNull() | (d == 0), F.lit(None).cast("double")).otherwise(
        signed.cast("double") / F.lit(float(unit)))


# --- ordering ------------------------------------------------------------------

def order_fields(keys: Iterable[tuple[str | Column, str, str]]) -> list[Column]:
    """Fields of a struct whose natural (ascending) order is the given sort order.

    ``keys`` holds ``(column, "asc"|"desc", "first"|"last")`` triples; the result
    is meant for ``min(struct(...))`` so that the first row in the sort order
    wins.  A descending key must be numeric; pass ``epoch_micros(ts)`` for a
    timestamp.
    """
    fields: list[Column] = []
    for i, (c, direction, nulls) in enumerate(keys):
        c = col(c)
        null_flag = c.isNull() if nulls == "last" else c.isNotNull()
        fields.append(null_flag.alias(f"_n{i}"))
        fields.append((-c if direction == "desc" else c).alias(f"_k{i}"))
    return fields


def asc_last(*names: str) -> list[tuple[str, str, str]]:
    """Ascending, nulls-last order keys for ``names``."""
    return [(n, "asc", "last") for n in names]


def first_by_order(order: Iterable[tuple[str | Column, str, str]],
                   payload: Sequence[str]) -> Column:
    """Aggregate picking the payload of the first row in ``order``.

    ``min`` over a struct is a plain aggregate, so Spark combines it map-side
    before the shuffle: a key holding a large share of the rows is reduced in
    every input partition instead of being sorted in one task, as a window
    partitioned by the key would be.
    """
    return F.min(F.struct(*order_fields(order),
                          F.struct(*[F.col(p) for p in payload]).alias("_row")))["_row"]
