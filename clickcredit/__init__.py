"""Marketing attribution analytics on Spark.

Tables of site visits (``sessions``), CRM leads (``leads``), the CRM change feed
(``lead_updates``) and the daily spend exports of two ad networks (``vk_ads``,
``ya_ads``) go in; attribution tables, campaign reports, data-quality checks,
streaming jobs and simple models come out.  Every operator is a function from
DataFrames to a DataFrame built from Spark's own operators, so Catalyst plans
the whole pipeline and nothing passes through the Python driver.
"""

__version__ = "0.1.0"
