"""SQL fragments shared by the DuckDB statements that restate the reports.

The statements are plain SQL over tables named ``sessions``, ``leads``,
``lead_updates``, ``vk_ads`` and ``ya_ads``; the tests run them in DuckDB and
compare their rows with the Spark results.
"""

PAID_LIST_SQL = "('cpc', 'cpm', 'cpa', 'youtube', 'cpp', 'tg', 'social')"


def ratio_sql(num: str, den: str, factor: int = 1, scale: int = 2) -> str:
    """``factor * num / den`` rounded half away from zero, exactly, as a double."""
    unit = 10 ** scale
    n = f"CAST(({num}) AS HUGEINT)"
    d = f"CAST(({den}) AS HUGEINT)"
    return (f"(CASE WHEN {d} IS NULL OR {n} IS NULL OR {d} = 0 THEN NULL ELSE "
            f"CAST(sign({n}) * sign({d}) * ((abs({n}) * {2 * factor * unit} + abs({d})) // (2 * abs({d}))) AS DOUBLE)"
            f" / {float(unit)} END)")


def day_text_sql(expr: str) -> str:
    return f"strftime({expr}, '%Y-%m-%d')"


def whole_days_sql(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) // 86400000000)"


FIRST_SESSION_SQL = """
SELECT visitor_id, visit_date, source, medium, campaign FROM (
  SELECT visitor_id, visit_date, source, medium, campaign,
         row_number() OVER (PARTITION BY visitor_id ORDER BY visit_date ASC NULLS LAST,
           source ASC NULLS LAST, medium ASC NULLS LAST, campaign ASC NULLS LAST) AS rn
  FROM sessions) WHERE rn = 1
"""
