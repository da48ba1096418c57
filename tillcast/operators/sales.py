"""Sales-line operators: cleaning, enrichment and per-store aggregates.

All functions are lazy DataFrame transformations.  Aggregations rely on
Spark's partial (map-side) aggregation, so a hot store or product is reduced
inside each task before the shuffle; exact distinct counts go through the
``Expand`` plan, which spreads a hot key over the distinct values.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions import labels as L
from tillcast.functions.numeric import EXACT, rounded_mean
from tillcast.schemas import SALES_BUSINESS_COLUMNS
from tillcast.session import cut_lineage
from tillcast.sources.warehouse import writer_tasks


def _ts(value: dt.datetime | str) -> Column:
    return F.lit(str(value)).cast("timestamp_ntz")


def sale_day_filter(day: dt.date | str, column: str = "transaction_date") -> Column:
    """``column`` within [day 00:00, next day 00:00) -- a range Parquet can skip on."""
    start = F.lit(str(day)).cast("date").cast("timestamp_ntz")
    return (F.col(column) >= start) & (F.col(column) < start + F.expr("INTERVAL 1 DAY"))


def sale_days_filter(days: Sequence[dt.date | str], column: str = "transaction_date") -> Column:
    """``column`` on one of ``days``; Parquet can skip on the range from the first day to the last."""
    first, last = (F.lit(str(day)).cast("date").cast("timestamp_ntz") for day in (min(days), max(days)))
    span = (F.col(column) >= first) & (F.col(column) < last + F.expr("INTERVAL 1 DAY"))
    return span & F.to_date(column).isin([F.lit(str(day)).cast("date") for day in days])


def scan_sales_day(staged: DataFrame, day: dt.date | str) -> DataFrame:
    """The six business columns of the staged lines sold on ``day``."""
    return staged.where(sale_day_filter(day)).select(*SALES_BUSINESS_COLUMNS)


def clip_negative(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Negative values become 0; NULL stays NULL; other values stay."""
    return df.withColumns({c: F.when(F.col(c) < 0, F.lit(0).cast(df.schema[c].dataType))
                           .otherwise(F.col(c)) for c in cols})


def line_total(df: DataFrame) -> DataFrame:
    """``total_amount`` = quantity x unit_price, exact to the cent."""
    return df.withColumn(
        "total_amount", (F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")).cast("decimal(12,2)"))


def add_audit_columns(df: DataFrame, source: str, batch_id: str, now: dt.datetime | str) -> DataFrame:
    return df.withColumns({
        "etl_created_at": _ts(now),
        "etl_source": F.lit(source),
        "etl_batch_id": F.lit(batch_id),
    })


def clean_sales(staged: DataFrame, source: str, batch_id: str, now: dt.datetime | str) -> DataFrame:
    """Staging lines -> ODS lines in one narrow projection (no shuffle).

    Every row is kept, repeats included.  Negative quantity and price are
    clipped to 0 before the line total is computed, so the total is never
    negative; staging import columns are dropped.
    """
    business = staged.select(*SALES_BUSINESS_COLUMNS)
    cleaned = line_total(clip_negative(business, ["quantity", "unit_price"]))
    cleaned = add_audit_columns(cleaned, source, batch_id, now)
    return cleaned.select(
        "transaction_id", "store_id", "product_id", "quantity", "unit_price", "total_amount",
        "transaction_date", "etl_created_at", "etl_source", "etl_batch_id")


def raw_amount(df: DataFrame) -> Column:
    """Line amount before clipping, as the checks see it."""
    return F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")


def active_stores(stores: DataFrame) -> DataFrame:
    """Stores whose flag is true; NULL counts as inactive."""
    return stores.where(F.coalesce(F.col("is_active"), F.lit(False)))


def join_stores(lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Add store name and city; lines of unknown stores drop out.

    The store table is a small dimension; Spark broadcasts it when its size
    is under the broadcast threshold and falls back to a shuffle join if not.
    """
    dim = stores.select("store_id", "store_name", "city_id", "city_name")
    return lines.join(dim, "store_id", "inner")


def join_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Add the product category; lines of unknown products drop out."""
    return lines.join(products.select("product_id", "category"), "product_id", "inner")


def enrich_sales_lines(clean: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Cleaned lines with store, city and category; unknown keys drop out."""
    out = join_products(join_stores(clean, stores), products)
    return out.select("transaction_id", "store_id", "product_id", "total_amount", "transaction_date",
                      "store_name", "city_id", "city_name", "category")


def _daily_measures(approximate: bool = False, rsd: float = 0.01) -> list[Column]:
    if approximate:
        receipts = F.greatest(F.approx_count_distinct("transaction_id", rsd), F.lit(1))
        products = F.greatest(F.approx_count_distinct("product_id", rsd), F.lit(1))
    else:
        receipts = F.count_distinct("transaction_id").cast("int")
        products = F.count_distinct("product_id").cast("int")
    return [
        F.sum("total_amount").cast("decimal(14,2)").alias("total_sales"),
        receipts.alias("total_transactions"),
        rounded_mean("total_amount", 2, "decimal(10,2)").alias("avg_receipt"),
        products.alias("unique_products_sold"),
    ]


def daily_store_sales(clean: DataFrame, stores: DataFrame) -> DataFrame:
    """Per known store and sale day: revenue, receipts, mean line amount, products.

    Only the store key is joined (a semi join), so unknown stores drop out;
    names are attached after aggregation by the callers that need them.
    """
    known = clean.join(stores.select("store_id"), "store_id", "left_semi")
    return (known.withColumn("report_date", F.to_date("transaction_date"))
            .groupBy("report_date", "store_id")
            .agg(*_daily_measures()))


def approx_daily_store_sales(clean: DataFrame, stores: DataFrame, rsd: float = 0.02) -> DataFrame:
    """``daily_store_sales`` with HyperLogLog++ distinct counts (one pass, no Expand).

    ``rsd`` 0.02 keeps about 95% of estimates within 4% of the exact count
    with ~3 KB of registers per store-day in each partial buffer (0.01 would
    need four times that); small counts are estimated almost exactly.
    """
    known = clean.join(stores.select("store_id"), "store_id", "left_semi")
    return (known.withColumn("report_date", F.to_date("transaction_date"))
            .groupBy("report_date", "store_id")
            .agg(*_daily_measures(approximate=True, rsd=rsd)))


SKETCH_BITS = 14


def store_day_sketches(clean: DataFrame, stores: DataFrame) -> DataFrame:
    """One summary per known store and sale day, from which distinct receipts and
    products of any longer period can be told.

    Distinct counts don't add up, but these sketches can be merged.
    """
    known = clean.join(stores.select("store_id"), "store_id", "left_semi")
    return (known.groupBy("store_id", F.to_date("transaction_date").alias("sale_date"))
            .agg(F.hll_sketch_agg("transaction_id", SKETCH_BITS).alias("receipts"), F.hll_sketch_agg("product_id", SKETCH_BITS).alias("products")))


def period_reach(sketches: DataFrame) -> DataFrame:
    """Distinct receipts and products per store for each month and quarter, within a few percent."""
    periods = F.explode(F.array(*(F.struct(F.lit(p).alias("period"), F.trunc("sale_date", p).alias("period_start")) for p in ("month", "quarter"))))
    counts = [F.hll_sketch_estimate(F.hll_union_agg(c)).alias(name) for c, name in (("receipts", "receipts"), ("products", "unique_products"))]
    return (sketches.select("store_id", periods.alias("p"), "receipts", "products").select("store_id", "p.*", "receipts", "products")
            .groupBy("store_id", "period", "period_start").agg(*counts))


def return_rates(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Returned lines (negative quantity) per store and category, from lines as staged.

    Lines are summed per store and product before they meet the product table.
    A product that isn't in it has the category NULL.
    """
    returned = F.col("quantity") < 0
    amount = -F.col("quantity").cast("decimal(10,0)") * F.greatest("unit_price", F.lit(0).cast("decimal(10,2)"))
    per_product = (lines.where(F.isnotnull("quantity")).groupBy("store_id", "product_id")
                   .agg(F.count(F.lit(1)).alias("lines"), F.count_if(returned).alias("return_lines"),
                        F.sum(F.when(returned & F.isnotnull("unit_price"), amount)).alias("amount")))
    return (per_product.join(products.select("product_id", "category"), "product_id", "left").groupBy("store_id", "category")
            .agg(F.sum("lines").alias("lines"), F.sum("return_lines").alias("return_lines"),
                 (F.sum("return_lines") / F.sum("lines")).alias("return_share"),
                 F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(22,2)").alias("returned_amount")))


def price_outliers(lines: DataFrame, products: DataFrame, factor: int = 10) -> DataFrame:
    """Lines of known products priced at least ``factor`` times the product's median price, or at most that part of it.

    Lines are counted per product and price first, so the exact median comes
    from the distinct prices.
    """
    priced = lines.where("unit_price > 0").join(products.select("product_id"), "product_id", "left_semi")
    usual = (priced.groupBy("product_id", "unit_price").agg(F.count(F.lit(1)).alias("n")).groupBy("product_id")
             .agg(F.percentile("unit_price", F.lit(0.5), F.col("n")).cast("decimal(11,3)").alias("usual_price")))
    far = (F.col("unit_price") >= F.col("usual_price") * factor) | (F.col("unit_price") * factor <= F.col("usual_price"))
    return priced.join(usual, "product_id").where(far).select(*SALES_BUSINESS_COLUMNS, "usual_price")


def product_pairs(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Pairs of products on the same receipt, and how much more often than by chance.

    A receipt's products are gathered once, and pairs are made where they are.
    """
    sold = lines.where("transaction_id is not null and quantity > 0").join(products.select("product_id"), "product_id", "left_semi")
    receipts = cut_lineage(sold.groupBy("transaction_id").agg(F.array_sort(F.collect_set("product_id")).alias("products")).select("products"))
    total = receipts.count()
    held = receipts.select(F.explode("products").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("receipts"))
    pairs = F.flatten(F.transform("products", lambda a, i: F.transform(
        F.slice("products", i + 2, F.size("products")), lambda b: F.struct(a.alias("product_a"), b.alias("product_b")))))
    together = receipts.select(F.inline(pairs)).groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("receipts_together"))
    of = {side: held.select(F.col("product").alias(f"product_{side}"), F.col("receipts").alias(f"with_{side}")) for side in "ab"}
    lift = F.col("receipts_together").cast("double") * total / (F.col("with_a").cast("double") * F.col("with_b"))
    return together.join(of["a"], "product_a").join(of["b"], "product_b").select("product_a", "product_b", "receipts_together", lift.alias("lift"))


def price_history(products: DataFrame, changes: DataFrame) -> DataFrame:
    """Periods of one price per product: ``valid_from`` (NULL for the price that
    ``products`` holds), ``valid_to`` (NULL for the last) and ``base_price``.

    ``changes`` are the applied changes with ``changed_at``, at most one per
    product and time.  One that keeps the price starts no period.
    """
    own = Window.partitionBy("product_id").orderBy(F.col("changed_at").asc_nulls_first())
    prices = products.select("product_id", F.lit(None).cast("timestamp_ntz").alias("changed_at"), "base_price").unionByName(
        changes.select("product_id", "changed_at", "base_price"))
    first, same = F.row_number().over(own) == 1, F.lag("base_price").over(own).eqNullSafe(F.col("base_price"))
    starts = prices.withColumn("starts", first | ~same).where("starts")
    return starts.select("product_id", F.col("changed_at").alias("valid_from"), F.lead("changed_at").over(own).alias("valid_to"), "base_price")


def sales_by_price(clean: DataFrame, periods: DataFrame) -> DataFrame:
    """Each price period with the lines sold in it; periods without lines stay."""
    sold = F.col("transaction_date")
    inside = ((F.col("product_id") == F.col("of_product")) & (F.isnull("valid_from") | (sold >= F.col("valid_from")))
              & (F.isnull("valid_to") | (sold < F.col("valid_to"))))
    keys = periods.select(F.col("product_id").alias("of_product"), "valid_from", "valid_to")
    sums = (clean.select("product_id", "transaction_date", "quantity", "total_amount").join(keys, inside)
            .groupBy("of_product", F.col("valid_from").alias("since"))
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"), F.sum("total_amount").cast("decimal(22,2)").alias("revenue")))
    same = (F.col("product_id") == F.col("of_product")) & F.col("valid_from").eqNullSafe(F.col("since"))
    return periods.join(sums, same, "left").select(*periods.columns, F.coalesce("lines", F.lit(0)).alias("lines"), "units", "revenue")


def monthly_digest(clean: DataFrame, stores: DataFrame) -> DataFrame:
    """Receipts, lines, revenue and mean receipt per month for each store, each city and the whole chain.

    Lines of one receipt are brought together once, in as many tasks as a large
    table needs, and summed there for each level.  A receipt without id counts
    towards lines and revenue only; lines of unknown stores belong to the city 'unknown'.
    """
    lines = clean.select(F.trunc("transaction_date", "month").alias("month"), "store_id", "transaction_id", "total_amount")
    by_receipt = lines.where("transaction_id is not null").repartition(writer_tasks(clean.sparkSession), "transaction_id")
    per_receipt = _receipts_by_level(by_receipt, stores).unionByName(_receipts_by_level(lines.where("transaction_id is null"), stores))
    named = F.when(F.isnotnull("transaction_id"), F.col("amount"))
    return (per_receipt.groupBy("level", "month", F.col("city").alias("city_name"), F.col("store").alias("store_id"))
            .agg(F.count("transaction_id").alias("receipts"), F.sum("lines").alias("lines"), L.money_text(F.sum("amount")).alias("revenue"),
                 L.money_text(F.try_divide(F.sum(named).cast("decimal(28,4)"), F.count(named).cast("decimal(10,0)"))).alias("mean_receipt")))


def _receipts_by_level(lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Lines and amount of each receipt in each month: in the whole chain, in each city and in each store."""
    receipts = lines.groupBy("month", "store_id", "transaction_id").agg(F.count(F.lit(1)).alias("lines"), F.sum("total_amount").alias("amount"))
    placed = receipts.join(stores.select("store_id", "city_name"), "store_id", "left").withColumn("city_name", F.coalesce("city_name", F.lit("unknown")))
    every = {"chain": (F.lit(None), F.lit(None)), "city": (F.col("city_name"), F.lit(None)), "store": (F.col("city_name"), F.col("store_id"))}
    levels = F.explode(F.array(*(F.struct(F.lit(level).alias("level"), city.cast("string").alias("city"), store.cast("int").alias("store"))
                                 for level, (city, store) in every.items())))
    return (placed.select("month", levels.alias("g"), "transaction_id", "lines", "amount")
            .groupBy("month", "g.level", "g.city", "g.store", "transaction_id").agg(F.sum("lines").alias("lines"), F.sum("amount").alias("amount")))


def category_sales(clean: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per store, sale day and category, for lines of known products.

    Lines are first summed per (day, store, product) -- partial aggregation
    runs before the shuffle, so a best-selling product becomes one row per
    store-day -- and only those sums meet the product table.  Sums of
    non-null amounts add up exactly, and a product with no amount stays NULL.
    """
    per_product = (clean.where(F.col("product_id").isNotNull())
                   .groupBy(F.to_date("transaction_date").alias("report_date"), "store_id", "product_id")
                   .agg(F.sum("total_amount").alias("product_sales")))
    return (per_product.join(products.select("product_id", "category"), "product_id", "inner")
            .groupBy("report_date", "store_id", "category")
            .agg(F.sum("product_sales").cast("decimal(22,2)").alias("category_sales"))
            .select("store_id", "report_date", "category", "category_sales"))


def top_category(cat_sales: DataFrame) -> DataFrame:
    """Best-selling category per store and day.

    A single aggregate instead of a ranking window: the minimum of
    (sales is NULL, -sales, category) puts the largest non-null sales first
    and breaks ties by the lowest category in binary order.
    """
    best = F.min(F.struct(F.col("category_sales").isNull().alias("no_sales"),
                          (-F.col("category_sales")).alias("neg_sales"),
                          F.col("category").alias("category")))
    # Grouped as (report_date, store_id), the key order of the daily
    # measures, so the mart joins the two without another shuffle.
    return (cat_sales.groupBy("report_date", "store_id").agg(best.alias("best"))
            .select("store_id", "report_date", F.col("best.category").alias("top_category")))


def sales_summary(clean: DataFrame) -> DataFrame:
    """Receipts, lines, revenue and the true mean receipt total, in one row.

    Receipts are first summed per transaction (a shuffle by receipt id whose
    partial aggregation keeps it small), then reduced to one row.
    """
    per_receipt = (clean.groupBy("transaction_id")
                   .agg(F.sum("total_amount").alias("receipt_total"),
                        F.count(F.lit(1)).alias("n_lines")))
    return per_receipt.agg(
        F.count("transaction_id").alias("receipts"),
        F.coalesce(F.sum("n_lines"), F.lit(0)).alias("lines"),
        F.sum("receipt_total").cast("decimal(22,2)").alias("revenue"),
        F.round(F.avg(F.when(F.col("transaction_id").isNotNull(), F.col("receipt_total")).cast(EXACT)), 2)
        .cast("decimal(22,2)").alias("mean_receipt"),
    )


def store_totals(clean: DataFrame) -> DataFrame:
    """Per store: total, mean and count of line amounts, and distinct receipts."""
    return clean.groupBy("store_id").agg(
        F.round(F.sum("total_amount"), 2).cast("decimal(22,2)").alias("total"),
        rounded_mean("total_amount", 2, "decimal(16,2)").alias("mean_amount"),
        F.count("total_amount").alias("line_count"),
        F.count_distinct("transaction_id").alias("receipts"),
    )


LINE_KEY = SALES_BUSINESS_COLUMNS
LINE_SOURCE = ["_imported_at", "_batch_id", "_source_file"]


def line_hash() -> Column:
    """The same number for all copies of a line, and rarely for others."""
    return F.xxhash64(*LINE_KEY)


def lines_held_once(staged: DataFrame) -> DataFrame:
    """Lines that have no copy, as ``one_line_each`` returns them, without ``kept_from``."""
    return staged.select(*LINE_KEY, F.lit(1).cast("bigint").alias("copies"), F.col("_imported_at").alias("first_imported_at"))


def line_copies(staged: DataFrame) -> DataFrame:
    """Distinct staged lines by import: the six business columns, where the
    line came from, and ``held``, how often it came from there."""
    return staged.groupBy(*LINE_KEY, *LINE_SOURCE).agg(F.count(F.lit(1)).alias("held"))


def one_line_each(copies: DataFrame) -> DataFrame:
    """Each line of ``line_copies`` once, with the number of its copies, its
    earliest import time and the import it is kept from (``kept_from``)."""
    source = F.struct(F.isnull("_imported_at").alias("undated"), *LINE_SOURCE)
    return copies.groupBy(*LINE_KEY).agg(F.sum("held").alias("copies"),
                                         F.min("_imported_at").alias("first_imported_at"),
                                         F.min(source).alias("kept_from"))


def removed_copies(copies: DataFrame, lines: DataFrame) -> DataFrame:
    """The copies that ``one_line_each`` left out, with their import and their number (``removed``)."""
    repeated = lines.where(F.col("copies") > 1).select(*[F.col(c).alias(f"k_{c}") for c in LINE_KEY], "kept_from")
    same_line = [F.col(c).eqNullSafe(F.col(f"k_{c}")) for c in LINE_KEY]
    kept = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"kept_from.{c}")) for c in LINE_SOURCE])
    return (copies.join(repeated, same_line)
            .withColumn("removed", F.col("held") - kept.cast("bigint")).where(F.col("removed") > 0)
            .select(*LINE_KEY, *LINE_SOURCE, "removed"))


def late_line_days(staged: DataFrame) -> DataFrame:
    """Sale days that got lines after their nightly load (02:00 the next day)."""
    sale_date = F.to_date("transaction_date")
    load_time = F.date_add(sale_date, 1).cast("timestamp_ntz") + F.expr("INTERVAL 2 HOURS")
    late = staged.where(F.col("_imported_at").isNotNull() & (F.col("_imported_at") > load_time))
    return (late.groupBy(sale_date.alias("sale_date"))
            .agg(F.count(F.lit(1)).alias("late_lines"),
                 F.max("_imported_at").alias("last_imported_at"),
                 F.count_distinct("_batch_id").alias("batches")))
