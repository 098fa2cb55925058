"""Retail sales over raw invoice lines.

Money is exact: ``unit_price`` is taken as its 2-decimal value and spend is
summed as DECIMAL, so ties between customers are exact. The aggregation per
(month, country, customer) is combined map-side, which keeps a wholesale
customer holding a tenth of all lines from overloading one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lumenfold.functions.scalar import is_blank, month_of_mdy, trim_ws
from lumenfold.operators.pairs import pairs_within
from lumenfold.operators.ranking import keep_extreme
from lumenfold.operators.stats import part_borders

MONEY = "decimal(38,2)"


def rejection_reason():
    """First applicable reason a line is not a valid sale, NULL for a valid sale."""
    inv = F.col("invoice")
    return (
        F.when(F.upper(F.substring(inv, 1, 1)) == "C", F.lit("cancelled"))
        .when(inv.rlike("[A-Za-z]$"), F.lit("adjustment"))
        .when(is_blank("customer_id"), F.lit("no_customer"))
    )


def line_spend():
    """quantity x unit price (2 decimals) as an exact decimal."""
    price = F.col("unit_price").try_cast("decimal(20,2)")
    return (F.col("quantity").cast("decimal(12,0)") * price).cast(MONEY)


def sale_day():
    """The day of a month-first ``M/D/YYYY H:MM`` text; NULL if it can't be read."""
    day = F.regexp_extract("invoice_date", r"^\s*(\d{1,2}/\d{1,2}/\d{4})\s", 1)
    return F.try_to_timestamp(day, F.lit("M/d/yyyy")).cast("date")


def invoice_line_checks(lines: DataFrame) -> DataFrame:
    """Every line, marked with its rejection reason; month and spend on valid lines."""
    checked = lines.withColumn("reason", rejection_reason())
    ok = F.col("reason").isNull()
    return checked.select(
        "invoice", "stock_code", "quantity", "invoice_date", "unit_price", "customer_id",
        trim_ws("country").alias("country"),
        "reason",
        F.when(ok, month_of_mdy("invoice_date")).alias("month"),
        F.when(ok, line_spend()).alias("spend"),
    )


def valid_sales(lines: DataFrame) -> DataFrame:
    """Valid sale lines with ``month``, trimmed ``country`` and exact ``spend``."""
    return invoice_line_checks(lines).filter(F.col("reason").isNull()).drop("reason")


def customer_spend(sales: DataFrame) -> DataFrame:
    """Total spend per (month, country, customer)."""
    return sales.groupBy("month", "country", "customer_id").agg(F.sum("spend").cast(MONEY).alias("spend"))


def top_spenders(spend: DataFrame) -> DataFrame:
    """Every customer with the highest spend of its (month, country)."""
    return keep_extreme(spend, "spend", by=["month", "country"]).select("month", "country", "customer_id", "spend")


def customer_retention(lines: DataFrame) -> DataFrame:
    """Per month of first purchase and month since then, how many of those customers bought.

    ``lines`` are valid sales; lines without a readable date are left out.
    """
    # one row per customer and month before anything else
    active = lines.select("customer_id", F.trunc(sale_day(), "month").alias("month")).filter("month IS NOT NULL").distinct()
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    number = F.months_between("month", "cohort").cast("int").alias("month_no")
    counted = active.join(first, "customer_id").groupBy("cohort", number).agg(F.count(F.lit(1)).alias("active"))
    return counted.join(sizes, "cohort").select(
        "cohort", "month_no", "active", "cohort_size", (F.col("active") / F.col("cohort_size")).alias("share"))


def baskets(sales: DataFrame) -> DataFrame:
    """Each product of each invoice once: ``invoice, stock_code``."""
    return sales.select("invoice", "stock_code").distinct()


def bought_together(baskets: DataFrame, k: int = 5, small: int = 20, hot_size: int = 1_000) -> DataFrame:
    """Per product, the ``k`` others whose invoices overlap most with its own.

    ``overlap`` is the number of invoices with both products over that with
    either. Counting the pairs of invoices with at most ``small`` products is cheap
    and gives each product a floor: its k-th overlap can only be higher when all
    invoices count. The overlap of two products is at most the ratio of their
    numbers of invoices. Pairs for which that is below both floors are dropped
    as they are formed, before anything is shuffled or counted. Very long
    invoices are split over tasks.
    """
    sizes = baskets.groupBy("stock_code").agg(F.count(F.lit(1)).alias("n"))
    lengths = baskets.groupBy("invoice").agg(F.count(F.lit(1)).alias("products"))
    best = Window.partitionBy("stock_code").orderBy(F.desc("overlap"), "companion")

    def ranked(items: DataFrame) -> DataFrame:
        """The best companions by the pairs of ``items``; ``item`` holds code, n and, if known, floor."""
        pairs = pairs_within(items, "invoice", "item", hot_size=hot_size)
        if "floor" in items.schema["item"].dataType.names:
            most = F.least("a.n", "b.n") / F.greatest("a.n", "b.n")
            pairs = pairs.filter(most >= F.least("a.floor", "b.floor"))
        # a task holds one entry per pair it meets, so entries carry no more than the overlap needs
        counted = pairs.groupBy(F.col("a.code").alias("a"), F.col("b.code").alias("b"), (F.col("a.n") + F.col("b.n")).alias("n")).agg(
            F.count(F.lit(1)).alias("together"))
        overlap = F.col("together") / (F.col("n") - F.col("together"))
        sides = F.explode(F.array(F.struct(F.col("a").alias("stock_code"), F.col("b").alias("companion")),
                                  F.struct(F.col("b").alias("stock_code"), F.col("a").alias("companion"))))
        return counted.select(sides.alias("pair"), "together", overlap.alias("overlap")).select(
            "pair.*", "together", "overlap").withColumn("position", F.row_number().over(best)).filter(F.col("position") <= k)

    item = [F.col("stock_code").alias("code"), "n"]
    short = baskets.join(lengths.filter(F.col("products") <= small), "invoice", "left_semi").join(sizes, "stock_code")
    floors = ranked(short.select("invoice", F.struct(*item).alias("item"))).filter(F.col("position") == k).select(
        "stock_code", F.col("overlap").alias("floor"))
    products = sizes.join(floors, "stock_code", "left").na.fill(0.0, "floor")
    return ranked(baskets.join(products, "stock_code").select("invoice", F.struct(*item, "floor").alias("item"))).select(
        "stock_code", "position", "companion", "together", "overlap")


def customers(sales: DataFrame) -> DataFrame:
    """Each customer's last purchase, number of invoices and total spend; sales without a readable date are left out."""
    dated = sales.select("customer_id", "invoice", "spend", sale_day().alias("day")).filter("day IS NOT NULL")
    # per invoice first, so that a customer with very many lines is spread over tasks
    invoices = dated.groupBy("customer_id", "invoice").agg(F.max("day").alias("day"), F.sum("spend").alias("spend"))
    return invoices.groupBy("customer_id").agg(
        F.max("day").alias("last_purchase"), F.count(F.lit(1)).alias("invoices"),
        F.coalesce(F.sum("spend"), F.lit(0)).cast(MONEY).alias("spend"))


def customer_segments(customers: DataFrame, parts: int = 5) -> DataFrame:
    """Score customers from 1 to ``parts`` by how recently, how often and for how much they bought.

    A score is 1 plus the whole part of ``parts`` times the share of customers who are strictly
    worse, so equal customers share a score. The few values at which scores rise are found
    first; scoring is then a comparison with them, without any ranking. ``customers``
    should be a stored table.
    """
    measures = {"recency_score": F.unix_date("last_purchase"), "frequency_score": F.col("invoices"), "spend_score": F.col("spend")}
    values = customers.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("measure"), value.cast(MONEY).alias("value")) for name, value in measures.items()
    ])).alias("v")).select("v.*")
    borders = part_borders(values, "value", ["measure"], parts).collect()  # three measures, parts - 1 values each

    def score(name, value):
        passed = [(value.cast(MONEY) > F.lit(b.border)).cast("int") for b in borders if b.measure == name]
        return sum(passed, F.lit(1)).alias(name)

    return customers.select("customer_id", "last_purchase", "invoices", "spend", *[score(*m) for m in measures.items()])
