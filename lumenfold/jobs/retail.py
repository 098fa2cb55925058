"""Retail jobs over invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenfold.plans import demand as dm
from lumenfold.plans import retail as rt
from lumenfold.sources import cut_lineage, read_table, store_split, store_table


def invoice_line_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mark every line; valid lines go to ``sales``, rejected ones to ``sales_quarantine``."""
    lines = read_table(spark, base_dir, "invoice_lines").drop("description")
    checked = rt.invoice_line_checks(lines)
    table = F.when(F.col("reason").isNull(), "sales").otherwise("sales_quarantine")
    sales, rejected = store_split(checked.withColumn("table", table), "table", ["sales", "sales_quarantine"])
    return sales.unionByName(rejected)


_CHECKS = """
c AS (SELECT invoice, stock_code, quantity, invoice_date, unit_price, customer_id,
        regexp_replace(country, '^\\s+|\\s+$', '', 'g') AS country,
        CASE WHEN upper(substr(invoice, 1, 1)) = 'C' THEN 'cancelled'
             WHEN regexp_matches(invoice, '[A-Za-z]$') THEN 'adjustment'
             WHEN customer_id IS NULL OR regexp_replace(customer_id, '\\s', '', 'g') = '' THEN 'no_customer'
        END AS reason
      FROM invoice_lines),
k AS (SELECT *, CASE WHEN reason IS NULL THEN CAST(split_part(invoice_date, '/', 1) AS INTEGER) END AS month,
             CASE WHEN reason IS NULL THEN CAST(quantity * CAST(unit_price AS DECIMAL(20,2)) AS DECIMAL(38,2)) END AS spend
      FROM c)
"""
INVOICE_LINE_CHECKS_SQL = "WITH " + _CHECKS + "SELECT * FROM k"


def top_spenders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top customers per (month, country); drops invalid lines before summing."""
    lines = read_table(spark, base_dir, "invoice_lines").select(
        "invoice", "stock_code", "quantity", "invoice_date", "unit_price", "customer_id", "country"
    )
    return rt.top_spenders(rt.customer_spend(rt.valid_sales(lines)))


TOP_SPENDERS_SQL = "WITH " + _CHECKS + """,
s AS (SELECT month, country, customer_id, CAST(SUM(spend) AS DECIMAL(38,2)) AS spend FROM k
      WHERE reason IS NULL GROUP BY 1, 2, 3)
SELECT * FROM s WHERE spend = (SELECT MAX(spend) FROM s x WHERE x.month = s.month AND x.country = s.country)
"""


def customer_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many of the customers who first bought in a month buy again in each later month."""
    return rt.customer_retention(rt.valid_sales(read_table(spark, base_dir, "invoice_lines")))


CUSTOMER_RETENTION_SQL = "WITH " + _CHECKS + """,
a AS (SELECT DISTINCT customer_id, date_trunc('month', strptime(invoice_date, '%m/%d/%Y %H:%M'))::DATE AS month
      FROM k WHERE reason IS NULL),
f AS (SELECT customer_id, MIN(month) AS cohort FROM a GROUP BY 1),
z AS (SELECT cohort, COUNT(*) AS cohort_size FROM f GROUP BY 1)
SELECT cohort, CAST(datediff('month', cohort, month) AS INTEGER) AS month_no, COUNT(*) AS active,
       ANY_VALUE(cohort_size) AS cohort_size, COUNT(*) / ANY_VALUE(cohort_size) AS share
FROM a JOIN f USING (customer_id) JOIN z USING (cohort) GROUP BY 1, 2
"""


def bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each product, the five products to offer beside it."""
    sales = rt.valid_sales(read_table(spark, base_dir, "invoice_lines"))
    return rt.bought_together(cut_lineage(rt.baskets(sales), "baskets"))


BOUGHT_TOGETHER_SQL = "WITH " + _CHECKS + """,
m AS (SELECT DISTINCT invoice, stock_code FROM k WHERE reason IS NULL),
z AS (SELECT stock_code, COUNT(*) AS n FROM m GROUP BY 1),
t AS (SELECT a.stock_code, b.stock_code AS companion, COUNT(*) AS together
      FROM m a JOIN m b ON a.invoice = b.invoice AND a.stock_code <> b.stock_code GROUP BY 1, 2),
o AS (SELECT t.*, together / (x.n + y.n - together) AS overlap
      FROM t JOIN z x ON x.stock_code = t.stock_code JOIN z y ON y.stock_code = t.companion)
SELECT stock_code, CAST(ROW_NUMBER() OVER (PARTITION BY stock_code ORDER BY overlap DESC, companion) AS INTEGER) AS position,
       companion, together, overlap FROM o QUALIFY position <= 5
"""


def customer_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores from 1 to 5 for how recently, how often and for how much each customer bought."""
    sales = rt.valid_sales(read_table(spark, base_dir, "invoice_lines"))
    return rt.customer_segments(cut_lineage(rt.customers(sales), "customers"))


CUSTOMER_SEGMENTS_SQL = "WITH " + _CHECKS + """,
u AS (SELECT customer_id, MAX(strptime(invoice_date, '%m/%d/%Y %H:%M'))::DATE AS last_purchase,
             COUNT(DISTINCT invoice) AS invoices, SUM(spend) AS spend FROM k WHERE reason IS NULL GROUP BY 1)
SELECT *, CAST(1 + 5 * (RANK() OVER (ORDER BY last_purchase) - 1) // COUNT(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (RANK() OVER (ORDER BY invoices) - 1) // COUNT(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (RANK() OVER (ORDER BY spend) - 1) // COUNT(*) OVER () AS INTEGER) AS spend_score FROM u
"""


def demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast and actual units of each product in the four weeks before that of the latest sale.

    Forecasts for the four weeks after them, learned from all full weeks, are
    stored as ``demand_forecast``.
    """
    sales = rt.valid_sales(read_table(spark, base_dir, "invoice_lines"))
    weekly = cut_lineage(dm.weekly_units(sales), "weekly-units")
    latest = weekly.agg(F.max("week")).first()[0] or 0
    weeks = F.explode(F.sequence(F.lit(latest), F.lit(latest + dm.AHEAD - 1)))
    coming = dm.forecast(weekly, latest).withColumn("week", weeks)
    store_table(coming.select("stock_code", dm.monday(F.col("week")).alias("week"), "forecast"), "demand_forecast")
    start = latest - dm.AHEAD
    return dm.beside_sales(dm.forecast(weekly, start), weekly, start).select(
        "stock_code", dm.monday(F.col("week")).alias("week"), "units", "forecast")
