"""Sales reports over the sold order lines: detail pages, shares, maps, revenue,
keyword search, clean snapshots and bulk table operations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logbeam.operators.dedup import count_copies, distinct_rows
from logbeam.operators.edits import count_where, criteria, delete_where, predicate, update_where
from logbeam.operators.numbering import number_rows
from logbeam.session import new_work_dir
from logbeam.sinks.files import write_partitioned, write_snapshot
from logbeam.sources.tables import read_table

DEFAULT_DATE, DEFAULT_KEYWORD = "2024-03-15", "red"
# Display labels used by the sales dashboard: gender and age bands.
GENDER_LABELS = {"F": "女", "M": "男"}
AGE_BANDS = ("20岁以下", "20-30岁", "30岁以上")


def sales(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "sale_detail")


def gender_label(c: Column) -> Column:
    return F.when(c == "F", GENDER_LABELS["F"]).when(c == "M", GENDER_LABELS["M"])


def day_matches(s: DataFrame, date: str, keyword: str) -> DataFrame:
    """A day's rows whose item name contains the keyword (case-sensitive)."""
    return s.where((F.col("dt") == date) & F.col("sku_name").contains(keyword))


def sale_detail_page_job(spark: SparkSession, base: str, date: str = DEFAULT_DATE,
                         keyword: str = DEFAULT_KEYWORD, page: int = 1, size: int = 20) -> DataFrame:
    """One 1-based page of a day's keyword matches, with the total number of matches.

    The page is an ordered offset and limit, so each partition keeps at most
    page * size rows; the total is a scalar subquery over the same matches.
    """
    m = day_matches(sales(spark, base), date, keyword).select(
        "user_id", "sku_id", "sku_name", gender_label(F.col("user_gender")).alias("user_gender"),
        "user_age", "sku_num", "order_amount")
    order = [F.col(c).asc_nulls_first() for c in m.columns]
    offset = (page - 1) * size
    rows = m.orderBy(*order).offset(offset).limit(size)
    total = m.agg(F.count(F.lit(1))).scalar()
    numbered = rows.withColumn("row_no", F.row_number().over(Window.orderBy(*order)) + offset)
    return numbered.select(F.col("row_no").cast("bigint"), total.alias("total"), *m.columns)


def shares(grouped: DataFrame, key: str) -> DataFrame:
    """Add each group's share of all rows; the grouped frame has one row per group."""
    return grouped.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy()))


def age_band(age: Column) -> Column:
    return (F.when(age < 20, AGE_BANDS[0]).when(age <= 30, AGE_BANDS[1])
            .when(age > 30, AGE_BANDS[2]))


def sales_by_age_band(spark: SparkSession, base: str, date: str = DEFAULT_DATE,
                      keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Count and share of a day's keyword matches per buyer age band."""
    m = day_matches(sales(spark, base), date, keyword)
    g = m.groupBy(age_band(F.col("user_age")).alias("band")).agg(F.count(F.lit(1)).alias("n"))
    return shares(g, "band")


def sales_by_gender(spark: SparkSession, base: str, date: str = DEFAULT_DATE,
                    keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Count and share of a day's keyword matches per buyer gender."""
    m = day_matches(sales(spark, base), date, keyword)
    g = m.groupBy(gender_label(F.col("user_gender")).alias("gender")).agg(F.count(F.lit(1)).alias("n"))
    return shares(g, "gender")


def sale_region_map_job(spark: SparkSession, base: str) -> DataFrame:
    """Units sold per province."""
    return (sales(spark, base).groupBy("region")
            .agg(F.coalesce(F.sum("sku_num"), F.lit(0)).cast("bigint").alias("units")))


PANEL_COLUMNS = ("region", "gender", "band")


def sales_panels(s: DataFrame) -> DataFrame:
    """Sales of each dt for every combination of region, gender and age band, totals included.

    `panel` names the columns a row is split by, so a total differs from a group
    whose value is null.  Sales are first added up per buyer, and one scan fills
    all panels.
    """
    keys = s.select("dt", "region", gender_label(F.col("user_gender")).alias("gender"), age_band(F.col("user_age")).alias("band"),
                    "user_id", "sku_num", "order_amount")
    per_buyer = keys.groupBy("dt", *PANEL_COLUMNS, "user_id").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("sku_num").alias("units"), F.sum("order_amount").alias("amount"))
    subsets = [[c for i, c in enumerate(PANEL_COLUMNS) if n >> i & 1] for n in range(1 << len(PANEL_COLUMNS))]
    panel = F.concat_ws(",", *[F.when(F.grouping(c) == 0, c) for c in PANEL_COLUMNS])
    return per_buyer.groupingSets([["dt", *chosen] for chosen in subsets], "dt", *PANEL_COLUMNS).agg(
        panel.alias("panel"), F.sum("sales").alias("sales"), F.count_distinct("user_id").alias("buyers"),
        F.coalesce(F.sum("units"), F.lit(0)).alias("units"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(26,2)").alias("amount")
    ).select("dt", "panel", *PANEL_COLUMNS, "sales", "buyers", "units", "amount")


def sales_dashboard_job(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Store all panels of the sales dashboard by date, so that a page reads only its own date."""
    panels, out_dir = sales_panels(sales(spark, base)), out_dir or new_work_dir(spark, "sales_dashboard")
    write_partitioned(panels, out_dir, ["dt"])
    return spark.read.schema(panels.schema).parquet(out_dir).select(*panels.columns)


def daily_category_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Exact revenue, units and distinct buyers per day and top-level category."""
    return (sales(spark, base).groupBy("dt", "sku_category1_name")
            .agg(F.coalesce(F.sum("order_amount"), F.lit(0).cast("decimal(26,2)")).alias("amount"),
                 F.sum("sku_num").cast("bigint").alias("units"),
                 F.count_distinct("user_id").alias("buyers")))


def sale_dedup_snapshot(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Distinct sale rows with their number of copies, written partitioned by dt."""
    out_dir = out_dir or new_work_dir(spark, "sale_dedup_snapshot")
    s = sales(spark, base)
    snapshot = count_copies(s)
    write_snapshot(snapshot, out_dir, ["dt"])
    return spark.read.schema(snapshot.schema).parquet(out_dir).select(*s.columns, "copies")


def sale_keyword_search(spark: SparkSession, base: str, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Items of any date whose name contains the keyword, ignoring case."""
    s = sales(spark, base).where(F.lower("sku_name").contains(keyword.lower()))
    return s.groupBy("dt", "sku_id", "sku_name").agg(F.count(F.lit(1)).alias("rows"),
                                                      F.sum("sku_num").cast("bigint").alias("units"))


# Default criteria of the result-table filter: an OR of two AND-groups.
DEFAULT_CRITERIA = [
    [("user_age", ">=", 60), ("region", "=", "gansu")],
    [("sku_num", "not in", (1, 2, 3)), ("order_count", "=", 3)],
]


def criteria_filter_rows(spark: SparkSession, base: str, groups=None) -> DataFrame:
    """Rows selected by an OR of AND-groups of column predicates."""
    cond = criteria(DEFAULT_CRITERIA if groups is None else groups)
    return sales(spark, base).where(cond).select("user_id", "sku_id", "user_age", "region",
                                                 "sku_num", "order_count")


def bulk_update_rows(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Set user_level '4' where region is gansu and level is 5; region null is skipped."""
    cond = predicate("region", "=", "gansu") & predicate("user_level", "=", "5")
    updated = update_where(sales(spark, base), cond, {"user_level": "4", "region": None}, skip_nulls=True)
    out_dir = out_dir or new_work_dir(spark, "bulk_update_rows")
    write_snapshot(updated, out_dir)
    return spark.read.parquet(out_dir).select("user_id", "sku_id", "region", "user_level", "dt")


def bulk_delete_rows(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Remove rows with sku_num > 8; rows with a null sku_num stay."""
    kept = delete_where(sales(spark, base), predicate("sku_num", ">", 8))
    out_dir = out_dir or new_work_dir(spark, "bulk_delete_rows")
    write_snapshot(kept, out_dir)
    return spark.read.parquet(out_dir).select("user_id", "sku_id", "sku_num", "dt")


def count_matching_rows(spark: SparkSession, base: str) -> DataFrame:
    """Rows where sku_num NOT IN (1, 2); null sku_num is not counted."""
    return count_where(sales(spark, base), predicate("sku_num", "not in", (1, 2)))


def distinct_values(spark: SparkSession, base: str) -> DataFrame:
    """Distinct (region, user_gender) pairs."""
    return distinct_rows(sales(spark, base), ["region", "user_gender"])


def ordered_rows(spark: SparkSession, base: str) -> DataFrame:
    """Rows in order of amount (descending, nulls last), user, item and date, numbered."""
    s = sales(spark, base).select("order_amount", "user_id", "sku_id", "dt")
    order = [F.col("order_amount").desc_nulls_last(), F.col("user_id").asc(),
             F.col("sku_id").asc(), F.col("dt").asc()]
    return number_rows(s, order).select("pos", "order_amount", "user_id", "sku_id", "dt")


SALE_DETAIL_PAGE_JOB_SQL = """
SELECT row_no, total, user_id, sku_id, sku_name, user_gender, user_age, sku_num, order_amount FROM (
  SELECT *, row_number() OVER (ORDER BY user_id NULLS FIRST, sku_id NULLS FIRST, sku_name NULLS FIRST,
           user_gender NULLS FIRST, user_age NULLS FIRST, sku_num NULLS FIRST, order_amount NULLS FIRST) AS row_no,
         count(*) OVER () AS total
  FROM (SELECT user_id, sku_id, sku_name,
               CASE user_gender WHEN 'F' THEN '女' WHEN 'M' THEN '男' END AS user_gender,
               user_age, sku_num, order_amount
        FROM sale_detail WHERE dt = '2024-03-15' AND contains(sku_name, 'red')))
WHERE row_no BETWEEN 1 AND 20"""

SALES_BY_AGE_BAND_SQL = """
SELECT band, count(*) AS n, count(*) / sum(count(*)) OVER () AS share FROM (
  SELECT CASE WHEN user_age < 20 THEN '20岁以下' WHEN user_age <= 30 THEN '20-30岁'
              WHEN user_age > 30 THEN '30岁以上' END AS band
  FROM sale_detail WHERE dt = '2024-03-15' AND contains(sku_name, 'red'))
GROUP BY band"""

SALES_BY_GENDER_SQL = """
SELECT gender, count(*) AS n, count(*) / sum(count(*)) OVER () AS share FROM (
  SELECT CASE user_gender WHEN 'F' THEN '女' WHEN 'M' THEN '男' END AS gender
  FROM sale_detail WHERE dt = '2024-03-15' AND contains(sku_name, 'red'))
GROUP BY gender"""

SALES_DASHBOARD_SQL = """
SELECT dt, concat_ws(',', CASE WHEN grouping(region) = 0 THEN 'region' END, CASE WHEN grouping(gender) = 0 THEN 'gender' END,
                     CASE WHEN grouping(band) = 0 THEN 'band' END) AS panel,
       region, gender, band, count(*) AS sales, count(DISTINCT user_id) AS buyers, coalesce(sum(sku_num), 0) AS units,
       CAST(coalesce(sum(order_amount), 0) AS DECIMAL(26, 2)) AS amount
FROM (SELECT *, CASE user_gender WHEN 'F' THEN '女' WHEN 'M' THEN '男' END AS gender,
             CASE WHEN user_age < 20 THEN '20岁以下' WHEN user_age <= 30 THEN '20-30岁'
                  WHEN user_age > 30 THEN '30岁以上' END AS band FROM sale_detail)
GROUP BY dt, CUBE (region, gender, band)"""

SALE_REGION_MAP_JOB_SQL = """
SELECT region, coalesce(sum(sku_num), 0) AS units FROM sale_detail GROUP BY region"""

DAILY_CATEGORY_REVENUE_SQL = """
SELECT dt, sku_category1_name, coalesce(sum(order_amount), 0) AS amount, sum(sku_num) AS units,
       count(DISTINCT user_id) AS buyers
FROM sale_detail GROUP BY ALL"""

SALE_DEDUP_SNAPSHOT_SQL = """
SELECT *, count(*) AS copies FROM sale_detail GROUP BY ALL"""

SALE_KEYWORD_SEARCH_SQL = """
SELECT dt, sku_id, sku_name, count(*) AS rows, sum(sku_num) AS units
FROM sale_detail WHERE contains(lower(sku_name), 'red') GROUP BY ALL"""

CRITERIA_FILTER_ROWS_SQL = """
SELECT user_id, sku_id, user_age, region, sku_num, order_count FROM sale_detail
WHERE (user_age >= 60 AND region = 'gansu') OR (sku_num NOT IN (1, 2, 3) AND order_count = 3)"""

BULK_UPDATE_ROWS_SQL = """
SELECT user_id, sku_id, region,
       CASE WHEN region = 'gansu' AND user_level = '5' THEN '4' ELSE user_level END AS user_level, dt
FROM sale_detail"""

BULK_DELETE_ROWS_SQL = """
SELECT user_id, sku_id, sku_num, dt FROM sale_detail WHERE sku_num IS NULL OR NOT (sku_num > 8)"""

COUNT_MATCHING_ROWS_SQL = """
SELECT count(*) FILTER (WHERE sku_num NOT IN (1, 2)) AS n FROM sale_detail"""

DISTINCT_VALUES_SQL = """
SELECT DISTINCT region, user_gender FROM sale_detail"""

ORDERED_ROWS_SQL = """
SELECT row_number() OVER (ORDER BY order_amount DESC NULLS LAST, user_id, sku_id, dt) AS pos,
       order_amount, user_id, sku_id, dt FROM sale_detail"""
