"""Sales analytics over the gold star schema.

Every report aggregates the fact first - per customer, product, order or day,
with Spark's partial (map-side) aggregation absorbing hot keys - and joins
dimension attributes only onto those pre-aggregated rows.  Windows run over
bounded groups (a customer's order days, a category's products, the months
of the calendar), never over raw fact lines of one key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.keys import with_surrogate_key
from strata.session import durable_checkpoint
from strata.plans.gold import GOLD_CTES_SQL, Gold


def _rev(c: str = "sales_amount") -> Column:
    return F.sum(F.col(c).cast("long"))


def _rev0(c: str = "sales_amount") -> Column:
    return F.coalesce(_rev(c), F.lit(0).cast("long"))


def month_of(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.trunc(c, "month")


def full_years(born: Column, on: Column) -> Column:
    """Completed years from ``born`` to ``on``; a birthday on ``on`` counts."""
    before_birthday = (F.month(on) < F.month(born)) | ((F.month(on) == F.month(born)) & (F.dayofmonth(on) < F.dayofmonth(born)))
    return (F.year(on) - F.year(born) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def _category_of_products(dim_products: DataFrame) -> DataFrame:
    return dim_products.select("product_key", "category")


# --- per customer -----------------------------------------------------------

def customer_behavior_of(fact: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Orders, lines, revenue, first and last order and recency per customer key."""
    return (fact.where(F.col("customer_key").isNotNull())
            .groupBy("customer_key")
            .agg(F.count_distinct("order_number").alias("orders"),
                 F.count(F.lit(1)).alias("lines"),
                 _rev().alias("revenue"),
                 F.min("order_date").alias("first_order_date"),
                 F.max("order_date").alias("last_order_date"))
            .withColumn("recency_days", F.datediff(F.lit(as_of.date()), F.col("last_order_date")).cast("int")))


def customer_behavior(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Per customer: orders, lines, revenue, first/last order and days since the last."""
    g = Gold.from_folder(spark, source_dir, as_of)
    return customer_behavior_of(g.fact_sales, g.as_of)


def top_customers_of(behavior: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` customers with the highest revenue (NULL last, then key), ranked.

    ``orderBy().limit()`` plans a distributed top-k: each partition keeps its
    best ``n`` rows and only those reach the final merge.
    """
    top = (behavior.orderBy(F.col("revenue").desc_nulls_last(), F.col("customer_key").asc())
           .limit(n).select("customer_key", "revenue", "orders"))
    w = Window.orderBy(F.col("revenue").desc_nulls_last(), F.col("customer_key").asc())
    return top.select(F.row_number().over(w).alias("position"), "customer_key", "revenue", "orders")


def top_customers(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """The hundred customers with the highest revenue, ranked."""
    g = Gold.from_folder(spark, source_dir, as_of)
    return top_customers_of(customer_behavior_of(g.fact_sales, g.as_of))


def customer_order_gaps_of(fact: DataFrame) -> DataFrame:
    """Average and longest gap in days between a customer's consecutive order days."""
    days = (fact.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
            .select("customer_key", "order_date").distinct())
    w = Window.partitionBy("customer_key").orderBy("order_date")
    gaps = days.withColumn("gap", F.datediff("order_date", F.lag("order_date").over(w)))
    return (gaps.groupBy("customer_key")
            .agg(F.count(F.lit(1)).alias("order_days"),
                 F.min("order_date").alias("first_day"), F.max("order_date").alias("last_day"),
                 F.max("gap").cast("int").alias("max_gap_days"))
            .where(F.col("order_days") >= 2)
            .select("customer_key", "order_days",
                    (F.datediff("last_day", "first_day") / (F.col("order_days") - 1)).cast("double").alias("avg_gap_days"),
                    "max_gap_days"))


def customer_order_gaps(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Per customer with two or more order days: average and longest gap."""
    return customer_order_gaps_of(Gold.from_folder(spark, source_dir, as_of).fact_sales)


def rolling_revenue_of(fact: DataFrame, days: int = 90) -> DataFrame:
    """Each customer's revenue per order day and over the ``days`` days ending on it.

    Lines are first summed per customer and day, so the window runs over at
    most one row per calendar day of a customer.
    """
    daily = (fact.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
             .groupBy("customer_key", "order_date").agg(_rev0().alias("day_revenue")))
    day_no = F.datediff(F.col("order_date"), F.lit(dt.date(1970, 1, 1)))
    w = Window.partitionBy("customer_key").orderBy(day_no).rangeBetween(-(days - 1), 0)
    return daily.select("customer_key", "order_date", "day_revenue",
                        F.sum("day_revenue").over(w).cast("long").alias(f"rolling_{days}d_revenue"))


def rolling_90_day_customer_revenue(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Per customer and order day: that day's revenue and the trailing 90 days'."""
    return rolling_revenue_of(Gold.from_folder(spark, source_dir, as_of).fact_sales, 90)


def rfm_scores_of(behavior: DataFrame) -> DataFrame:
    """Quintile scores 1..5 on recency, frequency and monetary value (5 is best).

    Each score splits the customers, in a fixed order, into five consecutive
    groups of floor(N/5) or one more, larger groups first.  Positions come from
    the distributed dense numbering, so no step gathers all customers in one task.
    """
    # One row per customer, read by the count and three rankings: materialised once.
    base = durable_checkpoint(
        behavior.where(F.col("last_order_date").isNotNull())
        .select("customer_key", "recency_days", F.col("orders").alias("frequency"),
                F.coalesce(F.col("revenue"), F.lit(0).cast("long")).alias("monetary")))
    n = base.count()
    q, r = divmod(n, 5)

    def score(df: DataFrame, name: str, order: list[Column]) -> DataFrame:
        pos = with_surrogate_key(df.select("customer_key", *[c for c in ("recency_days", "frequency", "monetary")]),
                                 "__pos", order)
        p = F.col("__pos")
        big = r * (q + 1)
        tile = (F.when(p <= F.lit(big), (p - 1) / F.lit(q + 1) + 1)
                .otherwise(F.lit(r) + (p - F.lit(big) - 1) / F.lit(max(q, 1)) + 1))
        return pos.select("customer_key", F.floor(tile).cast("int").alias(name))

    key = F.col("customer_key").asc()
    r_s = score(base, "r_score", [F.col("recency_days").desc(), key])
    f_s = score(base, "f_score", [F.col("frequency").asc(), key])
    m_s = score(base, "m_score", [F.col("monetary").asc(), key])
    return (base.join(r_s, "customer_key").join(f_s, "customer_key").join(m_s, "customer_key")
            .select("customer_key", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score"))


def rfm_scores(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Recency, frequency and monetary quintile scores for every buying customer."""
    g = Gold.from_folder(spark, source_dir, as_of)
    return rfm_scores_of(customer_behavior_of(g.fact_sales, g.as_of))


def customer_profile_of(fact: DataFrame, dim_customers: DataFrame, dim_products: DataFrame,
                        as_of: dt.datetime) -> DataFrame:
    """One wide row per dimension row: demographics, age, orders, revenue, favourite category."""
    behavior = customer_behavior_of(fact, as_of).select("customer_key", "orders", "revenue", "last_order_date")
    per_product = (fact.where(F.col("customer_key").isNotNull() & F.col("product_key").isNotNull())
                   .groupBy("customer_key", "product_key").agg(_rev().alias("amount")))
    per_category = (per_product.join(_category_of_products(dim_products), "product_key")
                    .where(F.col("category").isNotNull())
                    .groupBy("customer_key", "category").agg(F.sum("amount").alias("amount")))
    w = Window.partitionBy("customer_key").orderBy(F.col("amount").desc_nulls_last(), F.col("category").asc())
    favourite = (per_category.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") == 1)
                 .select("customer_key", F.col("category").alias("favourite_category")))
    return (dim_customers.select("customer_key", "customer_id", "country", "gender", "birthdate")
            .join(behavior, "customer_key", "left")
            .join(favourite, "customer_key", "left")
            .select("customer_key", "customer_id", "country", "gender",
                    full_years(F.col("birthdate"), F.lit(as_of.date())).alias("age"),
                    F.coalesce(F.col("orders"), F.lit(0).cast("long")).alias("orders"),
                    "revenue", "last_order_date", "favourite_category"))


def customer_profile(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """One wide row per customer: demographics, age, orders, revenue and favourite category."""
    g = Gold.from_folder(spark, source_dir, as_of)
    return customer_profile_of(g.fact_sales, g.dim_customers, g.dim_products, g.as_of)


# --- per product ------------------------------------------------------------

def product_performance_of(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Quantity, revenue, cost, margin and in-category revenue rank per product.

    Cost is quantity times the product's cost; with one cost per product key
    it equals the product cost times the summed quantity.
    """
    per = (fact.where(F.col("product_key").isNotNull()).groupBy("product_key")
           .agg(F.sum(F.col("quantity").cast("long")).alias("quantity"), _rev0().alias("revenue")))
    joined = per.join(dim_products.select("product_key", "category", "product_cost"), "product_key")
    cost = F.coalesce(F.col("quantity") * F.col("product_cost").cast("long"), F.lit(0).cast("long"))
    w = Window.partitionBy("category").orderBy(F.col("revenue").desc())
    return joined.select("product_key", "category", "quantity", "revenue", cost.alias("cost"),
                         (F.col("revenue") - cost).alias("margin"),
                         F.rank().over(w).cast("int").alias("category_rank"))


def product_performance(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Per product: quantity, revenue, cost, margin and revenue rank in its category."""
    g = Gold.from_folder(spark, source_dir, as_of)
    return product_performance_of(g.fact_sales, g.dim_products)


def top_products_per_category_of(performance: DataFrame, dim_products: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` best-selling products by revenue in each category."""
    w = Window.partitionBy("category").orderBy(F.col("revenue").desc(), F.col("product_key").asc())
    top = performance.withColumn("position", F.row_number().over(w)).where(F.col("position") <= n)
    return (top.join(dim_products.select("product_key", "product_number"), "product_key")
            .select("category", F.col("position").cast("int"), "product_key", "product_number", "revenue"))


def top_products_per_category(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """The five best-selling products by revenue in each category."""
    g = Gold.from_folder(spark, source_dir, as_of)
    return top_products_per_category_of(product_performance_of(g.fact_sales, g.dim_products), g.dim_products)


# --- over time --------------------------------------------------------------

def sales_trends_of(fact: DataFrame) -> DataFrame:
    """Monthly revenue and orders, running revenue and change from the prior month.

    The running window covers one row per calendar month.
    """
    monthly = (fact.where(F.col("order_date").isNotNull())
               .groupBy(month_of("order_date").alias("month"))
               .agg(_rev0().alias("revenue"), F.count_distinct("order_number").alias("orders")))
    w = Window.orderBy("month")
    prev = F.lag("revenue").over(w)
    return monthly.select(
        "month", "revenue", "orders",
        F.sum("revenue").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("long").alias("running_revenue"),
        F.when(prev.isNull() | (prev == 0), F.lit(None).cast("double"))
        .otherwise((F.col("revenue") - prev) * 100.0 / prev).alias("change_pct"))


def sales_trends(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Monthly revenue and orders with a running total and month-over-month change."""
    return sales_trends_of(Gold.from_folder(spark, source_dir, as_of).fact_sales)


def cohort_retention_of(fact: DataFrame) -> DataFrame:
    """Share of each first-order-month cohort active k months later."""
    base = fact.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
    active = base.select("customer_key", month_of("order_date").alias("month")).distinct()
    cohorts = active.groupBy("customer_key").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    offsets = (active.join(cohorts, "customer_key")
               .withColumn("month_offset", F.months_between("month", "cohort_month").cast("int"))
               .groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("active_customers")))
    return (offsets.join(sizes, "cohort_month")
            .select("cohort_month", "month_offset", "active_customers", "cohort_size",
                    (F.col("active_customers") / F.col("cohort_size")).alias("retention")))


def cohort_retention(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Monthly first-order cohorts and the share ordering again in later months."""
    return cohort_retention_of(Gold.from_folder(spark, source_dir, as_of).fact_sales)


def new_vs_returning_monthly_of(fact: DataFrame) -> DataFrame:
    """Per month: first-time versus returning customers and their revenue."""
    base = fact.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
    monthly = base.groupBy("customer_key", month_of("order_date").alias("month")).agg(_rev0().alias("revenue"))
    # A join with the first months would build the fact twice.
    tagged = monthly.withColumn("is_new", F.col("month") == F.min("month").over(Window.partitionBy("customer_key")))
    return (tagged.groupBy("month")
            .agg(F.count_if("is_new").alias("new_customers"),
                 F.count_if(~F.col("is_new")).alias("returning_customers"),
                 F.coalesce(F.sum(F.when(F.col("is_new"), F.col("revenue"))), F.lit(0)).cast("long").alias("new_revenue"),
                 F.coalesce(F.sum(F.when(~F.col("is_new"), F.col("revenue"))), F.lit(0)).cast("long").alias("returning_revenue")))


def new_vs_returning_monthly(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Per month: new versus returning customers with the revenue of each group."""
    return new_vs_returning_monthly_of(Gold.from_folder(spark, source_dir, as_of).fact_sales)


def repeat_purchase_rate_of(fact: DataFrame) -> DataFrame:
    """Per order year: buying customers and those with two or more orders."""
    base = fact.where(F.col("customer_key").isNotNull() & F.col("order_number").isNotNull()
                      & F.col("order_date").isNotNull())
    per = (base.groupBy(F.year("order_date").alias("order_year"), "customer_key")
           .agg(F.count_distinct("order_number").alias("n")))
    return (per.groupBy("order_year")
            .agg(F.count(F.lit(1)).alias("customers"), F.count_if(F.col("n") >= 2).alias("repeat_customers"))
            .select(F.col("order_year").cast("int"), "customers", "repeat_customers",
                    (F.col("repeat_customers") / F.col("customers")).alias("repeat_rate")))


def repeat_purchase_rate(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Per order year: customers, repeat customers and the repeat rate."""
    return repeat_purchase_rate_of(Gold.from_folder(spark, source_dir, as_of).fact_sales)


def monthly_revenue_trend_fit_of(trends: DataFrame) -> DataFrame:
    """Least-squares line through monthly revenue, with its R squared.

    x counts months from the first month in the data, so gaps still advance it.
    The input has one row per calendar month, so whole-table windows are small.
    """
    everything = Window.partitionBy()
    pts = trends.select(
        F.months_between("month", F.min("month").over(everything)).cast("double").alias("x"),
        F.col("revenue").cast("double").alias("y"))
    n = F.count(F.lit(1)).over(everything)
    sx, sy = F.sum("x").over(everything), F.sum("y").over(everything)
    sxx = F.sum(F.col("x") * F.col("x")).over(everything)
    sxy = F.sum(F.col("x") * F.col("y")).over(everything)
    stats = pts.select("x", "y", n.alias("n"), sx.alias("sx"), sy.alias("sy"), sxx.alias("sxx"), sxy.alias("sxy"))
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when((F.col("n") >= 2) & (denom != 0), (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom)
    fitted = stats.select("x", "y", "n", slope.alias("slope"),
                          F.when(F.col("n") >= 2, (F.col("sy") - slope * F.col("sx")) / F.col("n")).alias("intercept"),
                          (F.col("sy") / F.col("n")).alias("ybar"))
    fit = fitted.agg(F.count(F.lit(1)).alias("months"), F.first("slope").alias("slope"),
                     F.first("intercept").alias("intercept"),
                     F.sum(F.pow(F.col("y") - (F.col("intercept") + F.col("slope") * F.col("x")), 2)).alias("ssr"),
                     F.sum(F.pow(F.col("y") - F.col("ybar"), 2)).alias("sst"))
    return fit.select(F.col("months").cast("long"), "slope", "intercept",
                      F.when(F.col("sst") != 0, 1 - F.col("ssr") / F.col("sst")).alias("r2"))


def monthly_revenue_trend_fit(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Slope, intercept and fit quality of a straight-line trend in monthly revenue."""
    return monthly_revenue_trend_fit_of(sales_trends_of(Gold.from_folder(spark, source_dir, as_of).fact_sales))


# --- by dimension attribute -------------------------------------------------

def _per_customer_year(fact: DataFrame) -> DataFrame:
    return (fact.groupBy("customer_key", F.year("order_date").cast("int").alias("order_year"))
            .agg(_rev().alias("revenue"), F.count(F.lit(1)).alias("lines")))


def revenue_by_country_of(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Revenue, lines and customers per customer country and order year."""
    per = _per_customer_year(fact)
    dc = dim_customers.select("customer_key", "country")
    return (per.join(dc, "customer_key", "left")
            .groupBy("country", "order_year")
            .agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast("long").alias("revenue"),
                 F.sum("lines").cast("long").alias("lines"),
                 F.count_distinct("customer_key").alias("customers")))


def revenue_by_country(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Revenue, lines and customers per customer country and order year."""
    g = Gold.from_folder(spark, source_dir, as_of)
    return revenue_by_country_of(g.fact_sales, g.dim_customers)


def gender_revenue_split_of(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Revenue, lines and customers per customer gender as the dimension spells it."""
    per = fact.groupBy("customer_key").agg(_rev().alias("revenue"), F.count(F.lit(1)).alias("lines"))
    return (per.join(dim_customers.select("customer_key", "gender"), "customer_key", "left")
            .groupBy("gender")
            .agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast("long").alias("revenue"),
                 F.sum("lines").cast("long").alias("lines"),
                 F.count_distinct("customer_key").alias("customers")))


def gender_revenue_split(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Revenue, lines and customers per customer gender."""
    g = Gold.from_folder(spark, source_dir, as_of)
    return gender_revenue_split_of(g.fact_sales, g.dim_customers)


AGE_BANDS = [(25, "under_25"), (35, "25_34"), (45, "35_44"), (55, "45_54"), (65, "55_64")]


def age_band_revenue_of(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Revenue, lines and customers by the customer's age band on each order date."""
    per = (fact.groupBy("customer_key", "order_date")
           .agg(_rev().alias("revenue"), F.count(F.lit(1)).alias("lines")))
    joined = per.join(dim_customers.select("customer_key", "birthdate"), "customer_key", "left")
    age = full_years(F.col("birthdate"), F.col("order_date"))
    band = F.when(F.col("customer_key").isNull() | F.col("birthdate").isNull() | F.col("order_date").isNull()
                  | (age < 0), "unknown")
    for upper, label in AGE_BANDS:
        band = band.when(age < upper, label)
    band = band.otherwise("65_plus")
    return (joined.withColumn("band", band).groupBy("band")
            .agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast("long").alias("revenue"),
                 F.sum("lines").cast("long").alias("lines"),
                 F.count_distinct("customer_key").alias("customers")))


def age_band_revenue(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Revenue, lines and customers by age band at the time of each order."""
    g = Gold.from_folder(spark, source_dir, as_of)
    return age_band_revenue_of(g.fact_sales, g.dim_customers)


def _per_product_year(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    per = (fact.groupBy("product_key", F.year("order_date").cast("int").alias("order_year"))
           .agg(_rev().alias("revenue"), F.count(F.lit(1)).alias("lines")))
    return per.join(_category_of_products(dim_products), "product_key", "left")


def revenue_cube_category_year_of(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Revenue and lines by category and year with both subtotals and a grand total."""
    per = _per_product_year(fact, dim_products)
    return (per.cube("category", "order_year")
            .agg(F.grouping("category").alias("gc"), F.grouping("order_year").alias("gy"),
                 F.coalesce(F.sum("revenue"), F.lit(0)).cast("long").alias("revenue"),
                 F.sum("lines").cast("long").alias("lines"))
            .select("category", "order_year", (F.col("gc") == 1).alias("category_total"),
                    (F.col("gy") == 1).alias("year_total"), "revenue", "lines"))


def revenue_cube_category_year(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Revenue and lines per category and year, with subtotals and a grand total."""
    g = Gold.from_folder(spark, source_dir, as_of)
    return revenue_cube_category_year_of(g.fact_sales, g.dim_products)


def category_revenue_by_year_of(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    per = _per_product_year(fact.where(F.col("order_date").isNotNull()), dim_products)
    return (per.groupBy("order_year", "category")
            .agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast("long").alias("revenue")))


def category_revenue_share_by_year_of(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Each category's share of its year's revenue."""
    rev = category_revenue_by_year_of(fact, dim_products)
    year_total = F.sum("revenue").over(Window.partitionBy("order_year"))
    return rev.select("order_year", "category", "revenue",
                      F.when(year_total != 0, F.col("revenue") / year_total).alias("share"))


def category_revenue_share_by_year(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Each product category's share of yearly revenue."""
    g = Gold.from_folder(spark, source_dir, as_of)
    return category_revenue_share_by_year_of(g.fact_sales, g.dim_products)


def yoy_category_growth_of(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Revenue per category and year next to the category's previous-year revenue."""
    rev = category_revenue_by_year_of(fact, dim_products)
    # A join with the previous years would build the fact twice.
    year_before = Window.partitionBy("category").orderBy("order_year").rangeBetween(-1, -1)
    joined = rev.withColumn("prev_revenue", F.max("revenue").over(year_before))
    growth = F.when(F.col("prev_revenue").isNull() | (F.col("prev_revenue") == 0), F.lit(None).cast("double")) \
        .otherwise((F.col("revenue") - F.col("prev_revenue")) * 100.0 / F.col("prev_revenue"))
    return joined.select("order_year", "category", "revenue", "prev_revenue", growth.alias("growth_pct"))


def yoy_category_growth(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Year-over-year revenue growth per product category."""
    g = Gold.from_folder(spark, source_dir, as_of)
    return yoy_category_growth_of(g.fact_sales, g.dim_products)


def shipping_lead_time_of(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Order-to-shipment days per order year and category."""
    lead = F.datediff("shipping_date", "order_date")
    per = (fact.where(F.col("order_date").isNotNull() & F.col("shipping_date").isNotNull())
           .groupBy("product_key", F.year("order_date").cast("int").alias("order_year"))
           .agg(F.count(F.lit(1)).alias("lines"), F.sum(lead.cast("long")).alias("days"),
                F.min(lead).alias("min_days"), F.max(lead).alias("max_days"), F.count_if(lead < 0).alias("early")))
    return (per.join(_category_of_products(dim_products), "product_key", "left")
            .groupBy("order_year", "category")
            .agg(F.sum("lines").cast("long").alias("lines"),
                 (F.sum("days") / F.sum("lines")).cast("double").alias("avg_days"),
                 F.min("min_days").cast("int").alias("min_days"), F.max("max_days").cast("int").alias("max_days"),
                 F.sum("early").cast("long").alias("early_shipments")))


def shipping_lead_time(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Order-to-shipment days per order year and category: mean, min, max, early."""
    g = Gold.from_folder(spark, source_dir, as_of)
    return shipping_lead_time_of(g.fact_sales, g.dim_products)


def order_basket_stats_of(fact: DataFrame) -> DataFrame:
    """Per order: lines, distinct products, total quantity, revenue and order date."""
    return (fact.where(F.col("order_number").isNotNull()).groupBy("order_number")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("product_key").alias("distinct_products"),
                 F.sum(F.col("quantity").cast("long")).alias("quantity"), _rev().alias("revenue"),
                 F.min("order_date").alias("order_date")))


def order_basket_stats(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Per order: number of lines, distinct products, total quantity and revenue."""
    return order_basket_stats_of(Gold.from_folder(spark, source_dir, as_of).fact_sales)



# --- DuckDB statements of the same results, over the raw tables -------------

BEHAVIOR_CTE_SQL = f"""{GOLD_CTES_SQL},
cb AS (
  SELECT customer_key, count(DISTINCT order_number) AS orders, count(*) AS lines,
         CAST(sum(sales_amount) AS BIGINT) AS revenue, min(order_date) AS first_order_date,
         max(order_date) AS last_order_date, CAST(DATE '2025-01-01' - max(order_date) AS INTEGER) AS recency_days
  FROM fs WHERE customer_key IS NOT NULL GROUP BY customer_key),
pp AS (
  SELECT f.product_key, any_value(dp.category) AS category, CAST(sum(f.quantity) AS BIGINT) AS quantity,
         CAST(coalesce(sum(f.sales_amount), 0) AS BIGINT) AS revenue,
         CAST(coalesce(sum(CAST(f.quantity AS BIGINT) * dp.product_cost), 0) AS BIGINT) AS cost
  FROM fs f JOIN dp ON f.product_key = dp.product_key GROUP BY f.product_key)
"""

CUSTOMER_BEHAVIOR_SQL = f"WITH {BEHAVIOR_CTE_SQL} SELECT * FROM cb"

TOP_CUSTOMERS_SQL = f"""WITH {BEHAVIOR_CTE_SQL}
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, customer_key) AS INTEGER) AS position,
       customer_key, revenue, orders
FROM cb ORDER BY revenue DESC NULLS LAST, customer_key LIMIT 100"""

CUSTOMER_ORDER_GAPS_SQL = f"""WITH {GOLD_CTES_SQL},
d AS (SELECT DISTINCT customer_key, order_date FROM fs WHERE customer_key IS NOT NULL AND order_date IS NOT NULL),
g AS (SELECT customer_key, order_date, order_date - lag(order_date) OVER (PARTITION BY customer_key ORDER BY order_date) AS gap FROM d)
SELECT customer_key, count(*) AS order_days, CAST(max(order_date) - min(order_date) AS DOUBLE) / (count(*) - 1) AS avg_gap_days,
       CAST(max(gap) AS INTEGER) AS max_gap_days
FROM g GROUP BY customer_key HAVING count(*) >= 2"""

ROLLING_90_DAY_CUSTOMER_REVENUE_SQL = f"""WITH {GOLD_CTES_SQL},
d AS (SELECT customer_key, order_date, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS day_revenue
      FROM fs WHERE customer_key IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_key, order_date)
SELECT a.customer_key, a.order_date, a.day_revenue, CAST(sum(b.day_revenue) AS BIGINT) AS rolling_90d_revenue
FROM d a JOIN d b ON a.customer_key = b.customer_key AND b.order_date BETWEEN a.order_date - 89 AND a.order_date
GROUP BY a.customer_key, a.order_date, a.day_revenue"""

RFM_SCORES_SQL = f"""WITH {BEHAVIOR_CTE_SQL},
b AS (SELECT customer_key, recency_days, orders AS frequency, coalesce(revenue, 0) AS monetary
      FROM cb WHERE last_order_date IS NOT NULL)
SELECT customer_key, recency_days, frequency, monetary,
       CAST(ntile(5) OVER (ORDER BY recency_days DESC, customer_key) AS INTEGER) AS r_score,
       CAST(ntile(5) OVER (ORDER BY frequency, customer_key) AS INTEGER) AS f_score,
       CAST(ntile(5) OVER (ORDER BY monetary, customer_key) AS INTEGER) AS m_score
FROM b"""

CUSTOMER_PROFILE_SQL = f"""WITH {BEHAVIOR_CTE_SQL},
pc AS (SELECT f.customer_key, dp.category, sum(f.sales_amount) AS amount
       FROM fs f JOIN dp ON f.product_key = dp.product_key
       WHERE f.customer_key IS NOT NULL AND dp.category IS NOT NULL GROUP BY f.customer_key, dp.category),
fav AS (SELECT customer_key, category FROM (
          SELECT *, row_number() OVER (PARTITION BY customer_key ORDER BY amount DESC NULLS LAST, category) AS rn FROM pc)
        WHERE rn = 1)
SELECT dc.customer_key, dc.customer_id, dc.country, dc.gender,
       CAST(year(DATE '2025-01-01') - year(dc.birthdate)
            - CASE WHEN (1, 1) < (month(dc.birthdate), day(dc.birthdate)) THEN 1 ELSE 0 END AS INTEGER) AS age,
       coalesce(cb.orders, 0) AS orders, cb.revenue, cb.last_order_date, fav.category AS favourite_category
FROM dc LEFT JOIN cb ON dc.customer_key = cb.customer_key LEFT JOIN fav ON dc.customer_key = fav.customer_key"""

PRODUCT_PERFORMANCE_SQL = f"""WITH {BEHAVIOR_CTE_SQL}
SELECT product_key, category, quantity, revenue, cost, revenue - cost AS margin,
       CAST(rank() OVER (PARTITION BY category ORDER BY revenue DESC) AS INTEGER) AS category_rank
FROM pp"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""WITH {BEHAVIOR_CTE_SQL}
SELECT category, CAST(position AS INTEGER) AS position, product_key, product_number, revenue FROM (
  SELECT pp.category, row_number() OVER (PARTITION BY pp.category ORDER BY pp.revenue DESC, pp.product_key) AS position,
         pp.product_key, dp.product_number, pp.revenue
  FROM pp JOIN dp ON pp.product_key = dp.product_key)
WHERE position <= 5"""

TRENDS_CTE_SQL = f"""{GOLD_CTES_SQL},
m AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue,
             count(DISTINCT order_number) AS orders
      FROM fs WHERE order_date IS NOT NULL GROUP BY 1)
"""

SALES_TRENDS_SQL = f"""WITH {TRENDS_CTE_SQL}
SELECT month, revenue, orders, CAST(sum(revenue) OVER (ORDER BY month) AS BIGINT) AS running_revenue,
       CASE WHEN lag(revenue) OVER (ORDER BY month) IS NULL OR lag(revenue) OVER (ORDER BY month) = 0 THEN NULL
            ELSE (revenue - lag(revenue) OVER (ORDER BY month)) * 100.0 / lag(revenue) OVER (ORDER BY month) END AS change_pct
FROM m"""

MONTHLY_REVENUE_TREND_FIT_SQL = f"""WITH {TRENDS_CTE_SQL},
p AS (SELECT CAST(date_diff('month', min(month) OVER (), month) AS DOUBLE) AS x, CAST(revenue AS DOUBLE) AS y FROM m),
f AS (SELECT count(*) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, avg(y) AS ybar FROM p)
SELECT CAST(f.n AS BIGINT) AS months, CASE WHEN f.n >= 2 THEN f.slope END AS slope,
       CASE WHEN f.n >= 2 THEN f.intercept END AS intercept,
       CASE WHEN sum((p.y - f.ybar) ^ 2) <> 0
            THEN 1 - sum((p.y - (f.intercept + f.slope * p.x)) ^ 2) / sum((p.y - f.ybar) ^ 2) END AS r2
FROM p, f GROUP BY f.n, f.slope, f.intercept, f.ybar"""

COHORT_RETENTION_SQL = f"""WITH {GOLD_CTES_SQL},
a AS (SELECT DISTINCT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS month
      FROM fs WHERE customer_key IS NOT NULL AND order_date IS NOT NULL),
c AS (SELECT customer_key, min(month) AS cohort_month FROM a GROUP BY customer_key),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, a.month) AS INTEGER) AS month_offset,
       count(*) AS active_customers, any_value(s.cohort_size) AS cohort_size,
       count(*) / any_value(s.cohort_size) AS retention
FROM a JOIN c USING (customer_key) JOIN s USING (cohort_month) GROUP BY 1, 2"""

NEW_VS_RETURNING_MONTHLY_SQL = f"""WITH {GOLD_CTES_SQL},
mm AS (SELECT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS month, coalesce(sum(sales_amount), 0) AS revenue
       FROM fs WHERE customer_key IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2),
fm AS (SELECT customer_key, min(month) AS first_month FROM mm GROUP BY 1)
SELECT month, count(*) FILTER (WHERE month = first_month) AS new_customers,
       count(*) FILTER (WHERE month <> first_month) AS returning_customers,
       CAST(coalesce(sum(revenue) FILTER (WHERE month = first_month), 0) AS BIGINT) AS new_revenue,
       CAST(coalesce(sum(revenue) FILTER (WHERE month <> first_month), 0) AS BIGINT) AS returning_revenue
FROM mm JOIN fm USING (customer_key) GROUP BY month"""

REPEAT_PURCHASE_RATE_SQL = f"""WITH {GOLD_CTES_SQL},
y AS (SELECT CAST(year(order_date) AS INTEGER) AS order_year, customer_key, count(DISTINCT order_number) AS n
      FROM fs WHERE customer_key IS NOT NULL AND order_number IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2)
SELECT order_year, count(*) AS customers, count(*) FILTER (WHERE n >= 2) AS repeat_customers,
       count(*) FILTER (WHERE n >= 2) / count(*) AS repeat_rate
FROM y GROUP BY order_year"""

REVENUE_BY_COUNTRY_SQL = f"""WITH {GOLD_CTES_SQL}
SELECT dc.country, CAST(year(f.order_date) AS INTEGER) AS order_year, CAST(coalesce(sum(f.sales_amount), 0) AS BIGINT) AS revenue,
       count(*) AS lines, count(DISTINCT f.customer_key) AS customers
FROM fs f LEFT JOIN dc ON f.customer_key = dc.customer_key GROUP BY 1, 2"""

GENDER_REVENUE_SPLIT_SQL = f"""WITH {GOLD_CTES_SQL}
SELECT dc.gender, CAST(coalesce(sum(f.sales_amount), 0) AS BIGINT) AS revenue, count(*) AS lines,
       count(DISTINCT f.customer_key) AS customers
FROM fs f LEFT JOIN dc ON f.customer_key = dc.customer_key GROUP BY 1"""

AGE_BAND_REVENUE_SQL = f"""WITH {GOLD_CTES_SQL},
r AS (SELECT f.*, dc.birthdate,
             year(f.order_date) - year(dc.birthdate)
             - CASE WHEN (month(f.order_date), day(f.order_date)) < (month(dc.birthdate), day(dc.birthdate)) THEN 1 ELSE 0 END AS age
      FROM fs f LEFT JOIN dc ON f.customer_key = dc.customer_key)
SELECT CASE WHEN customer_key IS NULL OR birthdate IS NULL OR order_date IS NULL OR age < 0 THEN 'unknown'
            WHEN age < 25 THEN 'under_25' WHEN age < 35 THEN '25_34' WHEN age < 45 THEN '35_44'
            WHEN age < 55 THEN '45_54' WHEN age < 65 THEN '55_64' ELSE '65_plus' END AS band,
       CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue, count(*) AS lines, count(DISTINCT customer_key) AS customers
FROM r GROUP BY 1"""

CATEGORY_YEAR_CTE_SQL = f"""{GOLD_CTES_SQL},
fc AS (SELECT f.*, dp.category, CAST(year(f.order_date) AS INTEGER) AS order_year
       FROM fs f LEFT JOIN dp ON f.product_key = dp.product_key),
cy AS (SELECT order_year, category, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue
       FROM fc WHERE order_date IS NOT NULL GROUP BY 1, 2)
"""

REVENUE_CUBE_CATEGORY_YEAR_SQL = f"""WITH {CATEGORY_YEAR_CTE_SQL}
SELECT category, order_year, grouping(category) = 1 AS category_total, grouping(order_year) = 1 AS year_total,
       CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue, count(*) AS lines
FROM fc GROUP BY CUBE (category, order_year)"""

CATEGORY_REVENUE_SHARE_BY_YEAR_SQL = f"""WITH {CATEGORY_YEAR_CTE_SQL}
SELECT order_year, category, revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY order_year) <> 0
            THEN revenue / sum(revenue) OVER (PARTITION BY order_year) END AS share
FROM cy"""

YOY_CATEGORY_GROWTH_SQL = f"""WITH {CATEGORY_YEAR_CTE_SQL}
SELECT a.order_year, a.category, a.revenue, b.revenue AS prev_revenue,
       CASE WHEN b.revenue IS NULL OR b.revenue = 0 THEN NULL ELSE (a.revenue - b.revenue) * 100.0 / b.revenue END AS growth_pct
FROM cy a LEFT JOIN cy b ON b.order_year = a.order_year - 1 AND b.category IS NOT DISTINCT FROM a.category"""

SHIPPING_LEAD_TIME_SQL = f"""WITH {CATEGORY_YEAR_CTE_SQL}
SELECT order_year, category, count(*) AS lines, avg(shipping_date - order_date) AS avg_days,
       CAST(min(shipping_date - order_date) AS INTEGER) AS min_days, CAST(max(shipping_date - order_date) AS INTEGER) AS max_days,
       count(*) FILTER (WHERE shipping_date < order_date) AS early_shipments
FROM fc WHERE order_date IS NOT NULL AND shipping_date IS NOT NULL GROUP BY 1, 2"""

ORDER_BASKET_STATS_SQL = f"""WITH {GOLD_CTES_SQL}
SELECT order_number, count(*) AS lines, count(DISTINCT product_key) AS distinct_products,
       CAST(sum(quantity) AS BIGINT) AS quantity, CAST(sum(sales_amount) AS BIGINT) AS revenue, min(order_date) AS order_date
FROM fs WHERE order_number IS NOT NULL GROUP BY order_number"""


# --- product lines and fulfilment ----------------------------------------------

def product_line_revenue_of(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Revenue, quantity, lines and products per product line and order year."""
    per = (fact.groupBy("product_key", F.year("order_date").cast("int").alias("order_year"))
           .agg(_rev().alias("revenue"), F.sum(F.col("quantity").cast("long")).alias("quantity"),
                F.count(F.lit(1)).alias("lines")))
    return (per.join(dim_products.select("product_key", "product_line"), "product_key", "left")
            .groupBy("product_line", "order_year")
            .agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast("long").alias("revenue"),
                 F.sum("quantity").cast("long").alias("quantity"),
                 F.sum("lines").cast("long").alias("lines"),
                 F.count_distinct("product_key").alias("products")))


def product_line_revenue(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Revenue, quantity, lines and products per product line and order year."""
    g = Gold.from_folder(spark, source_dir, as_of)
    return product_line_revenue_of(g.fact_sales, g.dim_products)


def on_time_shipping_rate_of(fact: DataFrame) -> DataFrame:
    """Per order month: lines with ship and due dates, those shipped by the due date, and the rate."""
    dated = F.col("order_date").isNotNull() & F.col("shipping_date").isNotNull() & F.col("due_date").isNotNull()
    # Filtering the lines would decode all three dates twice, in a stage too long for the JVM to compile.
    return (fact.groupBy(month_of("order_date").alias("month"))
            .agg(F.count_if(dated).alias("lines"),
                 F.count_if(dated & (F.col("shipping_date") <= F.col("due_date"))).alias("on_time"))
            .where(F.col("lines") > 0)
            .withColumn("on_time_rate", F.col("on_time") / F.col("lines")))


def on_time_shipping_rate(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Per order month: share of lines shipped on or before their due date."""
    return on_time_shipping_rate_of(Gold.from_folder(spark, source_dir, as_of).fact_sales)


PRODUCT_LINE_REVENUE_SQL = f"""WITH {GOLD_CTES_SQL}
SELECT dp.product_line, CAST(year(f.order_date) AS INTEGER) AS order_year,
       CAST(coalesce(sum(f.sales_amount), 0) AS BIGINT) AS revenue, CAST(sum(f.quantity) AS BIGINT) AS quantity,
       count(*) AS lines, count(DISTINCT f.product_key) AS products
FROM fs f LEFT JOIN dp ON f.product_key = dp.product_key GROUP BY 1, 2"""

ON_TIME_SHIPPING_RATE_SQL = f"""WITH {GOLD_CTES_SQL}
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS lines,
       count(*) FILTER (WHERE shipping_date <= due_date) AS on_time,
       count(*) FILTER (WHERE shipping_date <= due_date) / count(*) AS on_time_rate
FROM fs WHERE order_date IS NOT NULL AND shipping_date IS NOT NULL AND due_date IS NOT NULL GROUP BY 1"""
