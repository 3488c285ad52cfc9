"""Running totals along each visitor's visits and leads, without pairing every visit with every lead.

Visits and leads of a visitor are put in one order of time, visits before leads of the same
instant.  Totals run within each visitor.  A busy visitor's rows are cut into buckets of time, whose
totals are completed from one summary row per bucket, so the work grows with visits plus leads, and a
visitor with a large share of all rows is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickcredit.functions.expressions import SESSION_KEY
from clickcredit.operators.skew import hot_keys
from clickcredit.session import written

KEY, BUSY, BUCKET = "visitor_id", "_busy", "_time_bucket"


def busy_with_leads(visits: DataFrame, leads: DataFrame) -> DataFrame:
    """Visitors with a large share of all visits and leads, and whether they have a lead, as ``_led``."""
    led = leads.select(KEY).distinct().withColumn("_led", F.lit(True))
    # The list is short and read several times, so it is written.
    return written(hot_keys(visits.select(KEY).union(leads.select(KEY))).select(KEY).join(led, KEY, "left"), "busy-visitors")


def visits_with_lead(visits: DataFrame, leads: DataFrame, busy: DataFrame) -> DataFrame:
    """Visits of visitors with a lead, with ``_busy`` true for the ``busy`` ones and null for others.

    A join on the visitor id puts all visits of one visitor into one task, so only visitors who aren't busy
    are looked up that way.  The busy ones are picked by their short list, where their visits lie.
    """
    many = visits.join(F.broadcast(busy.where("_led").select(KEY)), KEY, "left_semi").withColumn(BUSY, F.lit(True))
    few = (visits.join(F.broadcast(busy.select(KEY)), KEY, "left_anti").join(leads.select(KEY).distinct(), KEY, "left_semi")
           .withColumn(BUSY, F.lit(None).cast("boolean")))
    return many.union(few)


def timeline(visits: DataFrame, leads: DataFrame, once: bool = False, shape: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Visits of visitors with a lead, and all leads, as rows with ``at`` and ``is_lead``.

    Rows without a visitor id or a time are left out.  Columns of the other kind are null.  With ``once``
    equal visits count as one.  ``shape`` sums up visits, so that only those of visitors with a lead are; it
    has to keep ``visitor_id``, ``visit_date`` and ``_busy``.
    """
    leads = leads.where(F.col(KEY).isNotNull() & F.col("created_at").isNotNull())
    busy = busy_with_leads(visits, leads)
    visits = visits_with_lead(visits.where(F.col("visit_date").isNotNull()), leads, busy)
    visits = visits.distinct() if once else visits
    visits = shape(visits) if shape else visits
    marked = leads.join(F.broadcast(busy.select(KEY, F.lit(True).alias(BUSY))), KEY, "left")
    rows = (visits.withColumnRenamed("visit_date", "at").withColumn("is_lead", F.lit(False))
            .unionByName(marked.withColumnRenamed("created_at", "at").withColumn("is_lead", F.lit(True)), allowMissingColumns=True))
    return rows.withColumn(BUCKET, F.when(F.col(BUSY), F.date_trunc("minute", "at")))


def _last(c: Column | str) -> Column:
    return F.last(c, ignorenulls=True)


def running(rows: DataFrame, sums: dict[str, Column] | None = None, latest: dict[str, Column] | None = None,
            ties: Sequence[str] = (), backwards: bool = False, earliest: dict[str, Column] | None = None,
            last: dict[str, Column] | None = None, falling_ties: bool = False) -> DataFrame:
    """Add totals over a visitor's rows up to and including each row of a timeline.

    ``sums`` are added up; of ``latest`` the greatest value counts and of ``earliest`` the least, which must
    grow with time; of ``last`` the last one that isn't null.  With ``backwards`` totals run from the visitor's
    last row.  Rows of one instant are ordered by kind, then by ``ties``, nulls last, or the other
    way round with ``falling_ties``.
    """
    groups = ((sums, F.sum), (latest, F.max), (earliest, F.min), (last, _last))
    totals = {name: total for group, total in groups for name in group or {}}
    values = {name: totals[name](c) for group, _ in groups for name, c in (group or {}).items()}
    up, down = F.asc_nulls_last, F.desc_nulls_first
    order = [*[(down if backwards else up)(c) for c in ("at", "is_lead")], *[(down if backwards != falling_ties else up)(c) for c in ties]]
    ordered = Window.partitionBy(KEY, BUSY, BUCKET).orderBy(*order)
    inside = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The last row of a busy visitor's bucket has the bucket's totals.
    parts = (rows.where(BUSY).withColumns({f"_{name}": value.over(inside) for name, value in values.items()})
             .withColumn("_more", F.lead(F.lit(True)).over(ordered)).where("_more is null"))
    earlier = (Window.partitionBy(KEY).orderBy(F.desc(BUCKET) if backwards else F.asc(BUCKET))
               .rowsBetween(Window.unboundedPreceding, -1))
    before = parts.select(F.col(KEY).alias("_key"), F.col(BUSY).alias("_flag"), F.col(BUCKET).alias("_part"),
                          *[totals[name](f"_{name}").over(earlier).alias(f"_{name}") for name in values])
    joined = rows.withColumns({name: value.over(inside) for name, value in values.items()}).join(
        before, (F.col(KEY) == F.col("_key")) & (F.col(BUSY) == F.col("_flag")) & (F.col(BUCKET) == F.col("_part")), "left")
    whole = {F.sum: lambda own, before: F.coalesce(own, F.lit(0)) + F.coalesce(before, F.lit(0)),
             F.max: F.coalesce, _last: F.coalesce, F.min: lambda own, before: F.coalesce(before, own)}
    done = {name: whole[total](F.col(name), F.col(f"_{name}")) for name, total in totals.items()}
    return joined.withColumns(done).drop("_key", "_flag", "_part", *[f"_{name}" for name in values])


def later_leads(visits: DataFrame, leads: DataFrame, measures: dict[str, Column]) -> DataFrame:
    """Visits of visitors with a lead, with sums of ``measures`` over the leads at or after each visit."""
    values = leads.select(KEY, "created_at", *[c.alias(name) for name, c in measures.items()])
    totals = running(timeline(visits, values), {name: F.col(name) for name in measures}, backwards=True)
    return totals.where("not is_lead").withColumnRenamed("at", "visit_date").drop("is_lead", BUSY, BUCKET)


def last_visit_before(visits: DataFrame, leads: DataFrame, payload: Sequence[str] = SESSION_KEY,
                      preferred: Column | None = None) -> DataFrame:
    """Leads with their visitor's latest visit at or before them, as ``visit_date`` and ``payload``.

    Of visits at one instant the one with the smallest payload counts, nulls last.  If a visit
    fulfils ``preferred``, the latest such visit is taken.  Leads without an earlier visit are left out.
    """
    visit = F.when(~F.col("is_lead"), F.struct(F.col("at").alias("visit_date"), "_row"))
    best = [] if preferred is None else [preferred.alias("_best")]
    rows = timeline(visits.select(KEY, "visit_date", F.struct(*payload).alias("_row"), *best), leads)
    found = running(rows, ties=[f"_row.{c}" for c in payload], falling_ties=True,
                    last={"_any": visit} | ({"_good": F.when(F.col("_best"), visit)} if best else {}))
    return (found.where("is_lead").withColumn("_visit", F.coalesce("_good", "_any") if best else F.col("_any")).where("_visit is not null")
            .withColumnRenamed("at", "created_at")
            .select(*leads.columns, "_visit.visit_date", *[F.col(f"_visit._row.{c}").alias(c) for c in payload]))
