"""Jobs that apply the portable function set to the shop tables.

Each job projects one row per input row (or per distinct customer id, since
repeated customer rows are exact copies) with the function results beside
the key.  They double as worked examples of the functions' NULL and edge
rules on real, dirty data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from wharf import functions as W
from wharf.sources.scan import read_table

DATE_PARTS = list(W.dates.DATEADD_PARTS)
TRUNC_PARTS = list(W.dates.TRUNC_PARTS)


def _customers(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """One row per customer id: repeated export rows are exact copies, so a hash distinct suffices."""
    return read_table(spark, data_dir, "shop_customers", ["id", *columns]).distinct()


# ------------------------------------------------------------------ strings
def name_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer name lengths in code points, and the last name in UTF-8 bytes."""
    df = _customers(spark, data_dir, ["first_name", "last_name"])
    return df.select("id", W.length("first_name").alias("first_name_chars"),
                     W.length("last_name").alias("last_name_chars"),
                     W.length("last_name", unit="byte").alias("last_name_bytes"))


def email_at_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position of the first '@' in each email, 0 when absent."""
    df = _customers(spark, data_dir, ["email"])
    return df.select("id", W.position("@", "email").alias("at_position"))


def repaired_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emails with every literal ' at ' replaced by '@'."""
    df = _customers(spark, data_dir, ["email"])
    return df.select("id", W.replace("email", " at ", "@").alias("email_fixed"))


def customer_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """MD5 of each customer id (decimal text) and email (as stored)."""
    df = _customers(spark, data_dir, ["email"])
    return df.select("id", W.md5_text("id").alias("id_hash"), W.md5_text("email").alias("email_hash"))


def email_tails(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last 12 characters of each email, and the always-empty last 0 characters."""
    df = _customers(spark, data_dir, ["email"])
    return df.select("id", W.right("email", 12).alias("email_tail"), W.right("email", 0).alias("zero_tail"))


def email_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local part and domain around '@', and the text after the last '.'."""
    df = _customers(spark, data_dir, ["email"])
    return df.select("id", W.split_part("email", "@", 1).alias("local_part"),
                     W.split_part("email", "@", 2).alias("domain"),
                     W.split_part("email", ".", -1).alias("tld"))


def full_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last name joined by one space; a missing part gives NULL."""
    df = _customers(spark, data_dir, ["first_name", "last_name"])
    return df.select("id", W.concat("first_name", F.lit(" "), "last_name").alias("full_name"))


def decorated_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """'mailto:' prepended to, and '#shop' appended to, each email."""
    df = _customers(spark, data_dir, ["email"])
    return df.select("id", W.string_add("email", "mailto:", "prepend").alias("mailto"),
                     W.string_add("email", "#shop", "append").alias("tagged"))


def email_number_tails(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last three characters before '@', and that text as a number where it is one."""
    df = _customers(spark, data_dir, ["email"])
    tail = W.right(F.substring_index("email", "@", 1), 3)
    return (df.select("id", tail.alias("tail"))
            .select("id", "tail", W.safe_cast("tail", "bigint", from_text=True).alias("tail_number")))


# -------------------------------------------------------------------- casts
def refund_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each payment is a refund, as the text 'true' or 'false'."""
    df = read_table(spark, data_dir, "shop_payments", ["id", "amount"])
    return df.select("id", W.bool_to_text(F.col("amount") < 0).alias("is_refund"))


def portable_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment amounts and times cast to the portable types."""
    df = read_table(spark, data_dir, "shop_payments", ["id", "amount", "created_at"])
    return df.select(
        "id",
        W.cast_to("amount", "string").alias("amount_string"),
        W.cast_to("amount", "bigint").alias("amount_bigint"),
        W.cast_to("amount", "float").alias("amount_float"),
        W.cast_to("amount", "numeric").alias("amount_numeric"),
        W.cast_to("amount", "boolean").alias("amount_boolean"),
        W.cast_to("created_at", "timestamp").alias("created_at_timestamp"),
    )


# -------------------------------------------------------------------- dates
def payment_time_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment times plus one unit of each date part, and plus a NULL count."""
    df = read_table(spark, data_dir, "shop_payments", ["id", "created_at"])
    cols = [W.dateadd(p, 1, "created_at").alias(f"plus_{p}") for p in DATE_PARTS]
    return df.select("id", *cols, W.dateadd("day", F.lit(None), "created_at").alias("plus_null"))


def payment_time_truncations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment times truncated to each date part."""
    df = read_table(spark, data_dir, "shop_payments", ["id", "created_at"])
    return df.select("id", *[W.date_trunc(p, "created_at").alias(f"trunc_{p}") for p in TRUNC_PARTS])


def order_update_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date-part boundaries crossed between each order's date and its last update."""
    df = read_table(spark, data_dir, "shop_orders", ["id", "order_date", "updated_at"])
    return df.select("id", *[W.datediff("order_date", "updated_at", p).alias(f"diff_{p}") for p in DATE_PARTS])


def order_period_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last day of the month, quarter and year of each order date."""
    df = read_table(spark, data_dir, "shop_orders", ["id", "order_date"])
    return df.select("id", W.last_day("order_date", "month").alias("month_end"),
                     W.last_day("order_date", "quarter").alias("quarter_end"),
                     W.last_day("order_date", "year").alias("year_end"))


def order_update_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order update times plus an hour (the default), plus 3 days, minus 250 microseconds."""
    df = read_table(spark, data_dir, "shop_orders", ["id", "updated_at"])
    return df.select("id", W.timestamp_add("updated_at").alias("plus_default"),
                     W.timestamp_add("updated_at", 3, "day").alias("plus_3_days"),
                     W.timestamp_add("updated_at", -250, "microsecond").alias("minus_250_microseconds"))


def payments_before_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per payment: whether it was made before the current time and date (a clock range check)."""
    df = read_table(spark, data_dir, "shop_payments", ["id", "created_at"])
    return df.select("id", (F.col("created_at") <= W.dates.current_timestamp_utc()).alias("before_now"),
                     (F.to_date("created_at") <= W.dates.current_date_utc()).alias("on_or_before_today"))


# ------------------------------------------------------------------- arrays
def order_tag_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """[status, channel] as a typed text array, and a typed empty array."""
    df = read_table(spark, data_dir, "shop_orders", ["id", "status", "channel"])
    return df.select("id", W.array_construct(["status", "channel"], "string").alias("tags"),
                     W.array_construct([], "string").alias("no_tags"))


def order_tags_appended(spark: SparkSession, data_dir: str) -> DataFrame:
    """[channel] with status appended."""
    df = read_table(spark, data_dir, "shop_orders", ["id", "status", "channel"])
    return df.select("id", W.array_append(W.array_construct(["channel"], "string"), "status").alias("tags"))


def order_tags_concatenated(spark: SparkSession, data_dir: str) -> DataFrame:
    """[status, channel] followed by [status]."""
    df = read_table(spark, data_dir, "shop_orders", ["id", "status", "channel"])
    return df.select("id", W.array_concat(W.array_construct(["status", "channel"], "string"),
                                          W.array_construct(["status"], "string")).alias("joined"))


# ------------------------------------------------------------- aggregates
def buyers_with_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per buyer: whether any order is returned (unknown statuses skipped), and the order count."""
    df = read_table(spark, data_dir, "shop_orders", ["user_id", "status"]).where(F.col("user_id").isNotNull())
    return df.groupBy("user_id").agg(W.bool_or(F.col("status") == "returned").alias("has_return"),
                                     F.count(F.lit(1)).alias("n_orders"))


def feed_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order in the change feed: its (constant) order date and its row count."""
    df = read_table(spark, data_dir, "order_batches", ["order_id", "order_date"])
    return df.groupBy("order_id").agg(W.any_value("order_date").alias("order_date"),
                                      F.count(F.lit(1)).alias("num_rows"))


# ---------------------------------------- expected results as SQL (DuckDB)
_DISTINCT_CUSTOMERS = "(select distinct id, first_name, last_name, email from shop_customers)"
NAME_LENGTHS_SQL = f"""select id, cast(length(first_name) as int) as first_name_chars,
  cast(length(last_name) as int) as last_name_chars, cast(strlen(last_name) as int) as last_name_bytes
  from {_DISTINCT_CUSTOMERS}"""
EMAIL_AT_POSITION_SQL = f"select id, cast(coalesce(strpos(email, '@'), 0) as int) as at_position from {_DISTINCT_CUSTOMERS}"
REPAIRED_EMAILS_SQL = f"select id, replace(email, ' at ', '@') as email_fixed from {_DISTINCT_CUSTOMERS}"
CUSTOMER_HASHES_SQL = f"select id, md5(cast(id as varchar)) as id_hash, md5(email) as email_hash from {_DISTINCT_CUSTOMERS}"
EMAIL_TAILS_SQL = f"""select id, case when length(email) <= 12 then email
  else array_to_string(string_split(email, '')[length(email) - 11:], '') end as email_tail, '' as zero_tail
  from {_DISTINCT_CUSTOMERS}"""
EMAIL_PARTS_SQL = f"""select id, string_split(email, '@')[1] as local_part, string_split(email, '@')[2] as domain,
  string_split(email, '.')[-1] as tld from {_DISTINCT_CUSTOMERS}"""
FULL_NAMES_SQL = f"select id, first_name || ' ' || last_name as full_name from {_DISTINCT_CUSTOMERS}"
DECORATED_EMAILS_SQL = f"select id, 'mailto:' || email as mailto, email || '#shop' as tagged from {_DISTINCT_CUSTOMERS}"
EMAIL_NUMBER_TAILS_SQL = f"""with t as (select id, case when length(split_part(email, '@', 1)) <= 3 then split_part(email, '@', 1)
  else array_to_string(string_split(split_part(email, '@', 1), '')[length(split_part(email, '@', 1)) - 2:], '') end as tail
  from {_DISTINCT_CUSTOMERS})
  select id, tail, case when regexp_full_match(tail, '[+-]?[0-9]+') then try_cast(tail as bigint) end as tail_number from t"""
REFUND_FLAGS_SQL = "select id, cast(amount < 0 as varchar) as is_refund from shop_payments"
PORTABLE_CASTS_SQL = """select id, cast(amount as varchar) as amount_string, cast(amount as bigint) as amount_bigint,
  cast(amount as double) as amount_float, cast(amount as decimal(22,9)) as amount_numeric,
  amount <> 0 as amount_boolean, created_at as created_at_timestamp from shop_payments"""
PAYMENT_TIME_SHIFTS_SQL = """select id,
  date_trunc('second', created_at + interval 1 year) as plus_year,
  date_trunc('second', created_at + interval 3 month) as plus_quarter,
  date_trunc('second', created_at + interval 1 month) as plus_month,
  created_at + interval 7 day as plus_week, created_at + interval 1 day as plus_day,
  created_at + interval 1 hour as plus_hour, created_at + interval 1 minute as plus_minute,
  created_at + interval 1 second as plus_second, created_at + interval 1 millisecond as plus_millisecond,
  created_at + interval 1 microsecond as plus_microsecond, created_at as plus_null
  from shop_payments"""
PAYMENT_TIME_TRUNCATIONS_SQL = """select id,
  date_trunc('year', created_at) as trunc_year, date_trunc('quarter', created_at) as trunc_quarter,
  date_trunc('month', created_at) as trunc_month, date_trunc('week', created_at) as trunc_week,
  date_trunc('day', created_at) as trunc_day, date_trunc('hour', created_at) as trunc_hour,
  date_trunc('minute', created_at) as trunc_minute from shop_payments"""
ORDER_UPDATE_LAGS_SQL = """with t as (select id, cast(order_date as timestamp) as a, updated_at as b from shop_orders)
  select id,
  year(b) - year(a) as diff_year,
  (4 * year(b) + quarter(b)) - (4 * year(a) + quarter(a)) as diff_quarter,
  (12 * year(b) + month(b)) - (12 * year(a) + month(a)) as diff_month,
  cast(floor(date_diff('day', date '1970-01-05', cast(b as date)) / 7) as bigint)
    - cast(floor(date_diff('day', date '1970-01-05', cast(a as date)) / 7) as bigint) as diff_week,
  date_diff('day', date '1970-01-01', cast(b as date)) - date_diff('day', date '1970-01-01', cast(a as date)) as diff_day,
  (epoch_us(b) // 3600000000) - (epoch_us(a) // 3600000000) as diff_hour,
  (epoch_us(b) // 60000000) - (epoch_us(a) // 60000000) as diff_minute,
  (epoch_us(b) // 1000000) - (epoch_us(a) // 1000000) as diff_second,
  (epoch_us(b) // 1000) - (epoch_us(a) // 1000) as diff_millisecond,
  epoch_us(b) - epoch_us(a) as diff_microsecond
  from t"""
ORDER_PERIOD_ENDS_SQL = """select id, last_day(order_date) as month_end,
  cast(date_trunc('quarter', order_date) + interval 3 month - interval 1 day as date) as quarter_end,
  make_date(year(order_date), 12, 31) as year_end from shop_orders"""
ORDER_UPDATE_OFFSETS_SQL = """select id, updated_at + interval 1 hour as plus_default,
  updated_at + interval 72 hour as plus_3_days, updated_at - interval 250 microsecond as minus_250_microseconds
  from shop_orders"""
ORDER_TAG_ARRAYS_SQL = "select id, [status, channel] as tags, []::varchar[] as no_tags from shop_orders"
ORDER_TAGS_APPENDED_SQL = "select id, list_append([channel], status) as tags from shop_orders"
ORDER_TAGS_CONCATENATED_SQL = "select id, list_concat([status, channel], [status]) as joined from shop_orders"
BUYERS_WITH_RETURNS_SQL = """select user_id, bool_or(status = 'returned') as has_return, count(*) as n_orders
  from shop_orders where user_id is not null group by user_id"""
PAYMENTS_BEFORE_NOW_SQL = """select id, created_at <= localtimestamp as before_now,
  cast(created_at as date) <= current_date as on_or_before_today from shop_payments"""
FEED_ORDER_DATES_SQL = """select order_id, any_value(order_date) as order_date, count(*) as num_rows
  from order_batches group by order_id"""
