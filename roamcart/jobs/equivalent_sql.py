"""The models and reports restated as plain SQL (DuckDB dialect), for cross-checks.

Each constant is a complete query over the raw tables registered as views
under their own names (`order_status_log`, `app_users`, `fx_rates`,
`countries`, `fx_rate_pulls`) and, where its collection says so, over stored
models. Tests run them in DuckDB and compare with the
Spark jobs row for row. They state *what* a job returns, independently of how
the Spark job computes it: money uses exact integer arithmetic because DuckDB
divides decimals as doubles.
"""

from __future__ import annotations

# The Unicode White_Space characters, as DuckDB `chr` calls (same set as
# roamcart.functions.text.UNICODE_WHITESPACE).
_WS = "||".join(f"chr({c})" for c in [
    9, 10, 11, 12, 13, 32, 133, 160, 5760, 8192, 8193, 8194, 8195, 8196, 8197, 8198, 8199,
    8200, 8201, 8202, 8232, 8233, 8239, 8287, 12288,
])


def _trim(expr: str) -> str:
    return f"trim({expr}, {_WS})"


def _ts(expr: str) -> str:
    return f"cast(replace(replace({expr}, 'T', ' '), 'Z', '') as timestamp)"


def _usd(amount: str, rate: str) -> str:
    """amount / rate rounded half away from zero to 9 places, exactly (NULL on 0 / NULL)."""
    a = f"cast(round({amount} * 100) as hugeint)"
    r = f"cast(round({rate} * 1000000) as hugeint)"
    q = f"((2 * abs({a}) * 10000000000000 + {r}) // (2 * {r}))"
    return (f"case when {rate} is null or {rate} = 0 or {amount} is null then null "
            f"else cast(cast(sign({a}) * {q} as decimal(38,0)) * 0.000000001 as decimal(38,9)) end")


STAGED_ORDERS_CTE = f"""
stage_orders as (
  select
    md5(coalesce(order_id, '_null_') || '-' || coalesce(updated_at, '_null_')) as order_status_key,
    order_id,
    nullif(user_id, 'None') as user_id,
    upper({_trim('currency')}) as currency,
    upper({_trim('card_country')}) as card_country,
    upper({_trim('destination_country')}) as destination_country,
    lower({_trim("replace(payment_method, ' ', '_')")}) as payment_method,
    lower({_trim('status')}) as status,
    {_trim('esim_package')} as esim_package,
    cast(nullif(regexp_extract(esim_package, '(\\d+)GB', 1), '') as bigint) as package_data_gigabytes,
    cast(nullif(regexp_extract(esim_package, '(\\d+) Days', 1), '') as bigint) as package_validity_days,
    {_trim('esim_package')} = 'Unlimited' as is_unlimited_package,
    lower({_trim('status')}) = 'completed' as is_completed,
    lower({_trim('status')}) = 'refunded' as is_refunded,
    lower({_trim('status')}) = 'failed' as is_failed,
    cast(amount as decimal(38,9)) as amount,
    {_ts('created_at')} as created_at,
    {_ts('updated_at')} as updated_at
  from order_status_log
)"""

STAGED_USERS_CTE = f"""
stage_users as (
  select distinct
    cast(user_id as varchar) as user_id,
    lower({_trim('platform')}) as platform,
    lower({_trim("replace(acquisition_channel, ' ', '_')")}) as acquisition_channel,
    upper({_trim('ip_country')}) as ip_country,
    {_ts('created_at')} as created_at
  from app_users
)"""

_LATEST_COLS = ("order_id, user_id, currency, card_country, destination_country, payment_method, "
                "status, esim_package, package_data_gigabytes, package_validity_days, "
                "is_unlimited_package, is_completed, is_refunded, is_failed, amount, created_at, "
                "updated_at")
_LATEST_ORDER = ", ".join(
    f"{c} desc nulls last" for c in [
        "updated_at", "status", "user_id", "currency", "card_country", "destination_country",
        "payment_method", "esim_package", "package_data_gigabytes", "package_validity_days",
        "is_unlimited_package", "is_completed", "is_refunded", "is_failed", "amount", "created_at"])

LATEST_STATUS_CTE = f"""
latest_status as (
  select {_LATEST_COLS} from (
    select *, row_number() over (partition by order_id order by {_LATEST_ORDER}) as rn
    from stage_orders
  ) where rn = 1
)"""

_W = "partition by user_id order by order_created_at, order_id"
_NUMBERED_HEAD = ", ".join([
    "order_id", "order_currency", "order_card_country", "order_card_country_name",
    "order_destination_country", "order_destination_country_name", "order_payment_method",
    "order_status", "order_esim_package", "order_package_data_gigabytes",
    "order_package_validity_days", "order_is_unlimited_package", "order_is_completed",
    "order_is_refunded", "order_is_failed", "order_created_at", "order_updated_at", "user_id",
    "user_signup_platform", "user_signup_acquisition_channel", "user_signup_ip_country",
    "user_signup_ip_country_name", "user_signup_at", "order_amount_local", "order_amount_usd"])
NUMBERED_CTE = f"""
orders_numbered as (
  select {_NUMBERED_HEAD},
    customer_attempt_number, customer_purchase_number, is_first_attempt, is_first_purchase,
    case when _ok then _prev end as previous_purchase_at,
    cast(date_diff('day', cast(_prev as date), cast(order_created_at as date)) as bigint)
      * case when _ok then 1 end as days_since_previous_purchase,
    case when _ok then _first end as customer_first_purchase_at,
    cast(date_diff('day', cast(_first as date), cast(order_created_at as date)) as bigint)
      * case when _ok then 1 end as days_since_first_purchase,
    customer_prior_completions, customer_prior_refunds, customer_prior_failures
  from (
    select *,
      cast(row_number() over ({_W}) as bigint) as customer_attempt_number,
      case when coalesce(order_is_failed = false, false) then
        cast(count(*) filter (where coalesce(order_is_failed = false, false)) over ({_W} rows between unbounded preceding and current row) as bigint) end as customer_purchase_number,
      row_number() over ({_W}) = 1 as is_first_attempt,
      case when coalesce(order_is_failed = false, false) then
        count(*) filter (where coalesce(order_is_failed = false, false)) over ({_W} rows between unbounded preceding and current row) = 1 end as is_first_purchase,
      coalesce(order_is_failed = false, false) as _ok,
      max(case when coalesce(order_is_failed = false, false) then order_created_at end) over ({_W} rows between unbounded preceding and 1 preceding) as _prev,
      min(case when coalesce(order_is_failed = false, false) then order_created_at end) over (partition by user_id) as _first,
      cast(count(*) filter (where order_is_completed) over ({_W} rows between unbounded preceding and 1 preceding) as bigint) as customer_prior_completions,
      cast(count(*) filter (where order_is_refunded) over ({_W} rows between unbounded preceding and 1 preceding) as bigint) as customer_prior_refunds,
      cast(count(*) filter (where order_is_failed) over ({_W} rows between unbounded preceding and 1 preceding) as bigint) as customer_prior_failures
    from orders_enriched
  )
)"""

ROLLUP_CTE = """
customer_rollup as (
  select
    user_id,
    cast(count(*) as bigint) as total_orders,
    cast(count(*) filter (where order_is_completed) as bigint) as completed_orders,
    cast(count(*) filter (where order_is_refunded) as bigint) as refunded_orders,
    cast(count(*) filter (where order_is_failed) as bigint) as failed_orders,
    cast(count(*) filter (where order_is_failed = false) as bigint) as total_purchases,
    cast(sum(case when order_is_completed then order_amount_usd else 0 end) as decimal(38,9)) as total_revenue_usd,
    cast(sum(case when order_is_refunded then order_amount_usd else 0 end) as decimal(38,9)) as total_refunded_usd,
    min(order_created_at) as first_order_at,
    max(order_created_at) as last_order_at,
    min(case when order_is_failed = false then order_created_at end) as first_purchase_at,
    max(case when order_is_failed = false then order_created_at end) as last_purchase_at,
    max(order_updated_at) as last_order_updated_at,
    cast(date_diff('day',
      cast(min(case when customer_purchase_number = 1 then order_created_at end) as date),
      cast(min(case when customer_purchase_number = 2 then order_created_at end) as date)) as bigint)
      as days_to_second_purchase
  from orders_numbered
  group by user_id
)"""

ORDERS_MART_SELECT = """
  order_id, order_status, order_currency, order_card_country, order_card_country_name,
  order_destination_country, order_destination_country_name, order_payment_method,
  order_esim_package, order_package_data_gigabytes, order_package_validity_days,
  order_is_unlimited_package, order_is_completed, order_is_refunded, order_is_failed,
  order_created_at, order_updated_at, customer_attempt_number, is_first_attempt,
  customer_purchase_number, is_first_purchase, previous_purchase_at,
  days_since_previous_purchase, customer_first_purchase_at, days_since_first_purchase,
  customer_prior_completions, customer_prior_refunds, customer_prior_failures, user_id,
  user_signup_platform, user_signup_acquisition_channel, user_signup_ip_country,
  user_signup_ip_country_name, user_signup_at, order_amount_local, order_amount_usd"""

STAGED_CTES = ",".join([STAGED_ORDERS_CTE, STAGED_USERS_CTE, LATEST_STATUS_CTE])
ORDERS_CTE = f"orders as (select {ORDERS_MART_SELECT} from orders_numbered)"


def with_staged(select: str) -> str:
    """A full query: the staged tables and latest statuses as CTEs, then `select` over them."""
    return f"with {STAGED_CTES}\n{select}"


def with_models(select: str) -> str:
    """As `with_staged`, with the models made from the table `orders_enriched` (`orders`, `customer_rollup`, ...)."""
    return f"with {STAGED_CTES},{NUMBERED_CTE},{ROLLUP_CTE},\n{ORDERS_CTE}\n{select}"


STAGE_ORDERS_SQL = with_staged("select * from stage_orders")
STAGE_USERS_SQL = with_staged("select * from stage_users")
STAGE_EXCHANGE_RATES_SQL = "select currency, cast(usd_rate as decimal(38,9)) as usd_rate from fx_rates"
LATEST_STATUS_SQL = with_staged("select * from latest_status")
ORDERS_NUMBERED_SQL = with_models("select * from orders_numbered")
CUSTOMER_ROLLUP_SQL = with_models("select * from customer_rollup")
ORDERS_MART_SQL = with_models("select * from orders")


def _pct1(part: str, whole: str) -> str:
    """part * 100 / whole rounded half up to 1 place, exactly, for non-negative counts."""
    return (f"case when ({whole}) = 0 then null else "
            f"cast((2000 * cast({part} as hugeint) + ({whole})) // (2 * cast({whole} as hugeint)) as double) / 10 end")


def _ratio(part: str, whole: str) -> str:
    return f"case when ({whole}) = 0 then null else cast({part} as double) / cast({whole} as double) end"


_DONE_USD = "case when order_is_completed then order_amount_usd end"

ORDER_METRICS_BY_MONTH_SQL = with_models(f"""
select date_trunc('month', order_created_at) as order_month,
  count(*) as total_orders, count(distinct user_id) as unique_customers,
  count(*) filter (where order_is_completed) as completed_orders,
  count(*) filter (where order_is_refunded) as refunded_orders,
  count(*) filter (where order_is_failed) as failed_orders,
  count(*) filter (where is_first_purchase) as first_purchases,
  count(*) filter (where order_is_completed) + count(*) filter (where order_is_refunded)
    - count(*) filter (where is_first_purchase) as repeat_purchases,
  {_ratio("count(*) filter (where order_is_completed)", "count(*)")} as completion_rate,
  {_ratio("count(*) filter (where order_is_refunded)", "count(*)")} as refund_rate,
  {_ratio("count(*) filter (where order_is_failed)", "count(*)")} as failure_rate,
  {_ratio("count(*) filter (where is_first_purchase)",
          "count(*) filter (where order_is_completed) + count(*) filter (where order_is_refunded)")}
    as new_customer_rate
from orders group by 1""")

REVENUE_METRICS_BY_DESTINATION_SQL = with_models(f"""
select order_destination_country, order_destination_country_name,
  count(distinct user_id) as unique_customers,
  sum({_DONE_USD}) as total_revenue_usd,
  avg(cast({_DONE_USD} as double)) as average_order_value_usd,
  sum(case when order_is_completed and is_first_purchase then order_amount_usd end) as new_customer_revenue_usd,
  sum(case when order_is_completed and not is_first_purchase then order_amount_usd end) as repeat_customer_revenue_usd,
  {_ratio(f"sum({_DONE_USD})", "count(distinct user_id)")} as revenue_per_customer
from orders group by 1, 2""")

PURCHASE_METRICS_BY_CHANNEL_SQL = with_models("""
select user_signup_acquisition_channel,
  avg(customer_purchase_number) as avg_customer_purchase_number,
  avg(case when order_created_at >= timestamp '2026-07-01' - interval 90 day then customer_purchase_number end)
    as avg_purchase_number_last_90d,
  avg(case when order_created_at >= timestamp '2026-07-01' - interval 365 day then customer_purchase_number end)
    as avg_purchase_number_last_365d,
  avg(days_since_previous_purchase) as avg_days_between_purchases,
  avg(order_package_data_gigabytes) as avg_package_data_gigabytes,
  avg(order_package_validity_days) as avg_package_validity_days
from orders group by 1""")

ORDERS_METRICS_BY_PAYMENT_METHOD_SQL = with_models(f"""
select order_payment_method, count(*) as total_orders,
  count(*) filter (where order_is_completed) as completed_orders,
  count(*) filter (where order_is_failed) as failed_orders,
  {_ratio("count(*) filter (where order_is_completed)", "count(*)")} as completion_rate,
  {_ratio("count(*) filter (where order_is_failed)", "count(*)")} as failure_rate,
  sum({_DONE_USD}) as total_revenue_usd
from orders group by 1""")

CUSTOMERS_METRICS_OVERALL_SQL = with_models(f"""
select count(*) as total_customers, cast(sum(total_orders) as bigint) as sum_total_orders,
  avg(total_orders) as avg_orders_per_customer, avg(total_purchases) as avg_purchases_per_customer,
  sum(total_revenue_usd) as sum_revenue_usd, avg(customer_lifetime_days) as avg_customer_lifetime_days,
  count(*) filter (where is_repeat_purchaser) as repeat_purchasers,
  avg(days_to_second_purchase) as avg_days_to_second_purchase,
  count(*) filter (where has_repeat_within_90d) as repeat_within_90d,
  count(*) filter (where has_repeat_within_365d) as repeat_within_365d,
  {_ratio("count(*) filter (where is_repeat_purchaser)", "count(*)")} as repeat_purchaser_rate,
  {_ratio("sum(total_revenue_usd)", "count(*)")} as avg_revenue_per_customer,
  {_ratio("count(*) filter (where has_repeat_within_90d)", "count(*)")} as repeat_rate_90d,
  {_ratio("count(*) filter (where has_repeat_within_365d)", "count(*)")} as repeat_rate_365d
from customers""")

CUSTOMERS_METRICS_BY_COHORT_SQL = with_models(f"""
select acquisition_cohort_month, count(*) as total_customers,
  avg(total_purchases) as avg_purchases_per_customer, sum(total_revenue_usd) as sum_revenue_usd,
  count(*) filter (where is_repeat_purchaser) as repeat_purchasers,
  {_ratio("count(*) filter (where is_repeat_purchaser)", "count(*)")} as repeat_purchaser_rate,
  avg(days_to_second_purchase) as avg_days_to_second_purchase,
  {_ratio("count(*) filter (where has_repeat_within_90d)", "count(*)")} as repeat_rate_90d
from customers group by 1""")

CUSTOMERS_METRICS_BY_CHANNEL_PLATFORM_SQL = with_models(f"""
select acquisition_channel, platform, count(*) as total_customers,
  avg(total_orders) as avg_orders_per_customer, avg(customer_lifetime_days) as avg_customer_lifetime_days,
  sum(total_revenue_usd) as sum_revenue_usd,
  {_ratio("sum(total_revenue_usd)", "count(*)")} as avg_revenue_per_customer,
  {_ratio("count(*) filter (where has_repeat_within_365d)", "count(*)")} as repeat_rate_365d
from customers group by 1, 2""")

CUSTOMERS_METRICS_BY_IP_COUNTRY_SQL = with_models(f"""
select ip_country, ip_country_name, count(*) as total_customers,
  count(*) filter (where is_repeat_purchaser) as repeat_purchasers,
  count(*) filter (where has_repeat_within_90d) as repeat_within_90d,
  {_ratio("count(*) filter (where has_repeat_within_90d)", "count(*)")} as repeat_rate_90d
from customers group by 1, 2""")

METRIC_DRILLDOWN_REVENUE_SQL = with_models("""
select order_id, order_amount_usd, order_status, order_created_at, order_destination_country_name
from orders where order_is_completed and order_destination_country = 'OV'
  and order_created_at >= timestamp '2026-03-01' and order_created_at < timestamp '2026-04-01'""")

METRIC_DRILLDOWN_ORDERS_SQL = with_models("""
select order_id, order_status, order_amount_usd, order_created_at, order_destination_country_name
from orders where order_destination_country = 'ZD'
  and order_created_at >= timestamp '2026-02-01' and order_created_at < timestamp '2026-03-01'""")

METRIC_DRILLDOWN_CUSTOMERS_SQL = with_models("""
select distinct user_id, user_signup_platform, user_signup_acquisition_channel, user_signup_ip_country_name
from orders where order_destination_country = 'OV' and user_id is not null""")

_ALL_DONE = "sum(case when order_is_completed then order_amount_usd else 0 end)"
_NEW = "sum(case when order_is_completed and is_first_purchase then order_amount_usd else 0 end)"
_REP = "sum(case when order_is_completed and not is_first_purchase then order_amount_usd else 0 end)"

REPORT_REVENUE_SPLIT_SQL = with_models(f"""
select count(*) filter (where is_first_purchase) as first_purchases,
  count(*) filter (where not is_first_purchase) as repeat_purchases,
  {_pct1("count(*) filter (where is_first_purchase)", "count(customer_purchase_number)")} as new_customer_rate_pct,
  cast(round({_NEW}, 2) as decimal(38,2)) as new_customer_revenue_usd,
  cast(round({_REP}, 2) as decimal(38,2)) as repeat_customer_revenue_usd,
  case when {_ALL_DONE} = 0 then null
       else round(100.0 * cast({_REP} as double) / cast({_ALL_DONE} as double), 1) end
    as repeat_revenue_share_pct
from orders""")

_CHANNELS = f"""
channels as (
  select user_signup_acquisition_channel as channel, count(distinct user_id) as customers,
    count(*) filter (where is_first_purchase) as first_purchases,
    count(*) filter (where not is_first_purchase) as repeat_purchases,
    cast(round({_ALL_DONE}, 2) as decimal(38,2)) as total_revenue_usd
  from orders where user_signup_acquisition_channel is not null group by 1
)"""

REPORT_CHANNEL_BREAKDOWN_SQL = with_models(f"""
, {_CHANNELS}
select channel, customers, first_purchases, repeat_purchases,
  {_pct1("repeat_purchases", "first_purchases + repeat_purchases")} as repeat_purchase_pct,
  total_revenue_usd
from channels""").replace("\n\n, ", ",\n", 1)

REPORT_CHANNEL_VS_OVERALL_SQL = with_models(f"""
, {_CHANNELS}
select channel, {_pct1("repeat_purchases", "first_purchases + repeat_purchases")} as repeat_purchase_pct,
  100.0 * sum(repeat_purchases) over () / (sum(first_purchases) over () + sum(repeat_purchases) over ())
    as overall_repeat_pct,
  {_pct1("repeat_purchases", "first_purchases + repeat_purchases")}
    >= 100.0 * sum(repeat_purchases) over () / (sum(first_purchases) over () + sum(repeat_purchases) over ())
    as at_or_above_overall
from channels""").replace("\n\n, ", ",\n", 1)

_BUCKET = """case when total_purchases = 1 then '1 (one-time)' when total_purchases = 2 then '2'
  when total_purchases = 3 then '3' when total_purchases between 4 and 5 then '4-5'
  when total_purchases between 6 and 10 then '6-10' else '11+' end"""

PURCHASE_BUCKETS_SQL = with_models(f"""
select user_id, total_purchases, {_BUCKET} as purchase_bucket from customers where total_purchases >= 1""")

_FREQ = f"""
freq as (
  select {_BUCKET} as purchase_bucket, count(*) as customers, min(total_purchases) as sort_key
  from customers where total_purchases >= 1 group by 1
)"""

REPORT_PURCHASE_FREQUENCY_SQL = with_models(f"""
, {_FREQ}
select purchase_bucket, customers, {_pct1("customers", "sum(customers) over ()")} as pct_of_total, sort_key
from freq""").replace("\n\n, ", ",\n", 1)

REPORT_BUYER_SEGMENTS_SQL = with_models(f"""
, {_FREQ}
select cast(sum(customers) as bigint) as buyers,
  cast(sum(customers) filter (where sort_key > 1) as bigint) as repeat_buyers,
  100.0 * sum(customers) filter (where sort_key > 1) / sum(customers) as repeat_buyer_pct,
  cast(sum(customers) filter (where sort_key >= 6) as bigint) as power_buyers
from freq""").replace("\n\n, ", ",\n", 1)

REPORT_SECOND_PURCHASE_DAYS_SQL = with_models(
    "select days_to_second_purchase as days from customers where days_to_second_purchase is not null")

REPORT_SECOND_PURCHASE_HISTOGRAM_SQL = with_models("""
, vals as (select days_to_second_purchase as v from customers where days_to_second_purchase is not null),
k as (select greatest(1, cast(ceil(max(v) / 7.0) as bigint)) as k, median(v) as m from vals having count(*) > 0),
bins as (select unnest(generate_series(0, k - 1)) as b, m from k)
select cast(b * 7 as bigint) as bin_start, cast(b * 7 + 7 as bigint) as bin_end,
  cast((select count(*) from vals, k where least(floor(v / 7), k.k - 1) = bins.b) as bigint) as customers,
  cast(m as double) as median_days
from bins""").replace("\n\n, ", ",\n", 1)

COHORT_RETENTION_MATRIX_SQL = with_models(f"""
, p as (
  select user_id, date_trunc('month', customer_first_purchase_at) as cohort_month,
    date_trunc('month', order_created_at) as m
  from orders where customer_purchase_number is not null and user_id is not null
), c as (select cohort_month, count(distinct user_id) as cohort_customers from p group by 1)
select p.cohort_month,
  cast((year(m) - year(p.cohort_month)) * 12 + month(m) - month(p.cohort_month) as bigint) as months_since,
  count(distinct user_id) as active_customers, any_value(c.cohort_customers) as cohort_customers,
  {_ratio("count(distinct user_id)", "any_value(c.cohort_customers)")} as retention
from p join c on p.cohort_month = c.cohort_month group by 1, 2""").replace("\n\n, ", ",\n", 1)

NEW_VS_REPEAT_REVENUE_BY_MONTH_SQL = with_models(f"""
select date_trunc('month', order_created_at) as order_month,
  count(*) filter (where is_first_purchase) as first_purchases,
  count(*) filter (where not is_first_purchase) as repeat_purchases,
  coalesce({_NEW}, 0) as new_customer_revenue_usd, coalesce({_REP}, 0) as repeat_customer_revenue_usd,
  {_ratio(_REP, _ALL_DONE)} as repeat_revenue_share
from orders group by 1""")

REPURCHASE_GAP_BY_CHANNEL_SQL = with_models("""
select user_signup_acquisition_channel as channel, count(*) as gaps,
  avg(days_since_previous_purchase) as avg_days,
  cast(quantile_disc(days_since_previous_purchase, 0.5) as bigint) as median_days
from orders where days_since_previous_purchase is not null group by 1""")

REPEAT_RATE_BY_FIRST_PACKAGE_SQL = with_models(f"""
select o.order_esim_package as first_package, count(*) as customers,
  count(*) filter (where c.is_repeat_purchaser) as repeat_purchasers,
  {_ratio("count(*) filter (where c.is_repeat_purchaser)", "count(*)")} as repeat_share,
  avg(c.total_purchases) as avg_total_purchases
from orders o join customers c on o.user_id = c.user_id where o.is_first_purchase group by 1""")

DESTINATION_REVENUE_BY_MONTH_SQL = with_models("""
, d as (
  select date_trunc('month', order_created_at) as order_month, order_destination_country,
    order_destination_country_name, count(*) as completed_orders, sum(order_amount_usd) as revenue_usd
  from orders where order_is_completed group by 1, 2, 3
)
select *, cast(rank() over (partition by order_month order by revenue_usd desc nulls last) as bigint)
  as revenue_rank from d""").replace("\n\n, ", ",\n", 1)

SIGNUP_TO_FIRST_PURCHASE_BY_CHANNEL_SQL = with_models(f"""
, s as (
  select acquisition_channel,
    date_diff('day', cast(signup_at as date), cast(first_purchase_at as date)) as d
  from customers where first_purchase_at is not null
)
select acquisition_channel, count(*) as buyers, avg(d) as avg_days_to_first_purchase,
  count(*) filter (where d between 0 and 7) as first_purchase_within_7d,
  {_ratio("count(*) filter (where d between 0 and 7)", "count(*)")} as share_within_7d
from s group by 1""").replace("\n\n, ", ",\n", 1)

ORPHAN_ORDER_USERS_SQL = with_staged("""
select order_id, user_id, status, created_at from latest_status l
where user_id is not null and not exists (select 1 from stage_users u where u.user_id = l.user_id)""")

DUPLICATE_STATUS_KEYS_SQL = with_staged("""
select order_status_key, min(order_id) as order_id, min(updated_at) as updated_at, count(*) as occurrences
from stage_orders group by 1 having count(*) > 1""")

UNKNOWN_STATUS_VALUES_SQL = with_staged("""
select status, count(*) as rows, count(distinct order_id) as orders from stage_orders
where status is not null and status not in ('completed', 'refunded', 'failed') group by 1""")

CONFLICTING_STATUS_TIES_SQL = with_staged("""
, top as (select order_id, max(updated_at) as updated_at from stage_orders group by 1),
t as (
  select s.order_id, s.updated_at, list_sort(list(distinct s.status) filter (where s.status is not null)) as statuses
  from stage_orders s join top on s.order_id = top.order_id and s.updated_at = top.updated_at group by 1, 2
)
select t.order_id, t.updated_at, t.statuses, l.status as kept_status
from t join latest_status l on t.order_id = l.order_id where len(t.statuses) >= 2""").replace("\n\n, ", ",\n", 1)

LATE_ARRIVALS_SQL = f"""
with r as (select distinct * from order_status_log),
x as (select order_id, loaded_at, {_ts('updated_at')} as u from r)
select cast(u as date) as update_day, count(*) as status_rows,
  count(*) filter (where loaded_at >= cast(cast(u as date) + 1 as timestamptz)) as late_rows,
  count(distinct order_id) filter (where loaded_at >= cast(cast(u as date) + 1 as timestamptz)) as late_orders,
  max(epoch_us(loaded_at) - epoch_us(cast(u as timestamptz))) / 3600000000.0 as max_delay_hours
from x group by 1"""

UNPARSED_PACKAGE_LABELS_SQL = with_staged("""
select esim_package, package_data_gigabytes, package_validity_days, count(*) as orders from latest_status
where esim_package is not null and not is_unlimited_package
  and (package_data_gigabytes is null or package_validity_days is null) group by 1, 2, 3""")

PACKAGE_CATALOG_SQL = with_staged("""
select esim_package, package_data_gigabytes, package_validity_days, is_unlimited_package, count(*) as orders
from latest_status group by 1, 2, 3, 4""")

UNCONVERTED_ORDERS_SQL = with_staged("""
, x as (
  select l.currency as order_currency,
    case when l.amount is null then 'no_amount' when l.currency is null then 'no_currency'
         when r.currency is null then 'no_rate' when r.usd_rate = 0 then 'zero_rate' end as reason
  from latest_status l left join fx_rates r on l.currency = r.currency
)
select order_currency, reason, count(*) as orders from x where reason is not null group by 1, 2""").replace("\n\n, ", ",\n", 1)

CHECK_SOURCE_FRESHNESS_SQL = f"""
with s as (
  select 'order_status_log' as source, max({_ts('created_at')}) as max_loaded_at from order_status_log
  union all
  select 'app_users', max({_ts('created_at')}) from app_users
)
select source, max_loaded_at,
  (epoch_us(timestamp '2026-07-03') - epoch_us(max_loaded_at)) / 3600000000.0 as age_hours,
  case when (epoch_us(timestamp '2026-07-03') - epoch_us(max_loaded_at)) / 3600000000.0 > 72 then 'error'
       when (epoch_us(timestamp '2026-07-03') - epoch_us(max_loaded_at)) / 3600000000.0 > 36 then 'warn'
       else 'pass' end as status
from s"""

CHANGED_USERS_IN_WINDOW_SQL = with_staged("""
, l as (
  select * from (
    select *, row_number() over (partition by order_id order by updated_at desc nulls last, status desc nulls last,
      user_id desc nulls last, currency desc nulls last, card_country desc nulls last,
      destination_country desc nulls last, payment_method desc nulls last, esim_package desc nulls last,
      package_data_gigabytes desc nulls last, package_validity_days desc nulls last,
      is_unlimited_package desc nulls last, is_completed desc nulls last, is_refunded desc nulls last,
      is_failed desc nulls last, amount desc nulls last, created_at desc nulls last) as rn
    from stage_orders where updated_at < timestamp '2026-03-11'
  ) where rn = 1
)
select distinct user_id from l where updated_at >= timestamp '2026-03-10'""").replace("\n\n, ", ",\n", 1)


_RATE_HISTORY = """
rate_history as (
  select currency, usd_rate, valid_from, lead(valid_from) over (partition by currency order by valid_from) as valid_to
  from (
    select currency, cast(usd_rate as decimal(38,9)) as usd_rate, pulled_at as valid_from,
      lag(usd_rate) over (partition by currency order by pulled_at) as prev
    from (select distinct currency, usd_rate, pulled_at from fx_rate_pulls)
  ) where prev is null or prev <> usd_rate
)"""

SNAPSHOT_EXCHANGE_RATES_SQL = f"with {_RATE_HISTORY}\nselect * from rate_history"

RATE_PULL_COVERAGE_SQL = """
with p as (select distinct currency, usd_rate, pulled_at from fx_rate_pulls),
c as (select *, lag(usd_rate) over (partition by currency order by pulled_at) as prev from p)
select currency, count(distinct pulled_at) as pulls, min(pulled_at) as first_pulled_at,
  max(pulled_at) as last_pulled_at,
  cast(date_diff('day', cast(min(pulled_at) as date), cast(max(pulled_at) as date)) + 1
       - count(distinct cast(pulled_at as date)) as bigint) as days_without_pull,
  count(*) filter (where prev is not null and prev <> usd_rate) as rate_changes
from c group by 1"""

_ASOF = f"""
asof_conv as (
  select l.order_id, l.currency as order_currency, l.created_at as order_created_at,
    l.amount as order_amount_local, h.usd_rate as asof_usd_rate,
    {_usd('l.amount', 'h.usd_rate')} as order_amount_usd_asof
  from latest_status l left join rate_history h on l.currency = h.currency
    and h.valid_from <= cast(l.created_at as timestamptz)
    and (h.valid_to is null or cast(l.created_at as timestamptz) < h.valid_to)
)"""

CONVERT_ASOF_RATE_SQL = with_staged(f"\n, {_RATE_HISTORY}, {_ASOF}\nselect * from asof_conv").replace("\n\n, ", ",\n", 1)

CONVERT_OPEN_SNAPSHOT_RATE_SQL = with_staged(f"""
, {_RATE_HISTORY}
select l.order_id, l.currency as order_currency, l.amount as order_amount_local,
  h.usd_rate as open_usd_rate, {_usd('l.amount', 'h.usd_rate')} as order_amount_usd_open
from latest_status l left join (select * from rate_history where valid_to is null) h on l.currency = h.currency""").replace("\n\n, ", ",\n", 1)

REVENUE_ASOF_VS_CURRENT_BY_MONTH_SQL = with_models(f"""
, {_RATE_HISTORY}, {_ASOF}
select date_trunc('month', e.order_created_at) as order_month, count(*) as completed_orders,
  count(e.order_amount_usd) as converted_current, count(a.order_amount_usd_asof) as converted_asof,
  sum(e.order_amount_usd) as revenue_current_usd, sum(a.order_amount_usd_asof) as revenue_asof_usd
from orders_enriched e join asof_conv a on e.order_id = a.order_id
where e.order_is_completed group by 1""").replace("\n\n, ", ",\n", 1)

_BEFORE_END = "stage_orders where updated_at < timestamp '2026-03-11'"

REPLAY_OLD_WINDOW_SQL = with_staged(
    "select * from latest_status").replace("from stage_orders\n  ) where rn = 1", f"from {_BEFORE_END}\n  ) where rn = 1")

REFUND_LAG_DAYS_SQL = with_staged("""
, r as (
  select order_id, min(created_at) as c, min(updated_at) as u from stage_orders
  where status = 'refunded' group by 1
), l as (select cast(date_diff('day', cast(c as date), cast(u as date)) as bigint) as lag_days, count(*) as refunded_orders
  from r group by 1)
select lag_days, refunded_orders, refunded_orders / sum(refunded_orders) over () as share,
  sum(refunded_orders) over (order by lag_days rows between unbounded preceding and current row)
    / sum(refunded_orders) over () as cumulative_share
from l""").replace("\n\n, ", ",\n", 1)



def _latest_cte(name: str, condition: str) -> str:
    """A CTE `name`: the latest-status rows over staged rows matching `condition`."""
    return f"""
{name} as (
  select {_LATEST_COLS} from (
    select *, row_number() over (partition by order_id order by {_LATEST_ORDER}) as rn
    from stage_orders where {condition}
  ) where rn = 1
)"""


_WINDOW = "updated_at >= timestamp '2026-03-10' and updated_at < timestamp '2026-03-11'"

HISTORY_OF_CHANGED_USERS_SQL = with_models("""
select * from orders_enriched e where exists (
  select 1 from latest_status l
  where l.updated_at >= timestamp '2026-03-10' and l.user_id is not distinct from e.user_id)
""").replace("from stage_orders\n  ) where rn = 1",
             "from stage_orders where updated_at < timestamp '2026-03-11'\n  ) where rn = 1")

MERGE_APPEND_NEW_COLUMNS_SQL = with_staged(f"""
, {_latest_cte("target_rows", "updated_at < timestamp '2026-03-10'")},
{_latest_cte("batch_rows", _WINDOW)},
counts as (
  select order_id, count(*) as window_status_rows
  from (select distinct * from stage_orders where {_WINDOW}) group by 1
)
select t.*, cast(null as bigint) as window_status_rows from target_rows t
where not exists (select 1 from batch_rows b where b.order_id = t.order_id and b.updated_at >= t.updated_at)
union all
select b.*, c.window_status_rows from batch_rows b left join counts c on b.order_id = c.order_id
where not exists (select 1 from target_rows t where t.order_id = b.order_id and t.updated_at > b.updated_at)
""").replace("\n\n, ", ",\n", 1)

REPEAT_RATE_BY_FIRST_DESTINATION_SQL = with_models(f"""
select o.order_destination_country as first_destination,
  o.order_destination_country_name as first_destination_name, count(*) as customers,
  count(*) filter (where c.is_repeat_purchaser) as repeat_purchasers,
  {_ratio("count(*) filter (where c.is_repeat_purchaser)", "count(*)")} as repeat_share,
  count(*) filter (where c.has_repeat_within_90d) as repeat_within_90d,
  {_ratio("count(*) filter (where c.has_repeat_within_90d)", "count(*)")} as repeat_rate_90d,
  avg(c.total_purchases) as avg_total_purchases
from orders o join customers c on o.user_id = c.user_id where o.is_first_purchase group by 1, 2""")

REPEAT_RATE_BY_FIRST_PAYMENT_METHOD_SQL = with_models(f"""
select o.order_payment_method as first_payment_method, count(*) as customers,
  count(*) filter (where c.is_repeat_purchaser) as repeat_purchasers,
  {_ratio("count(*) filter (where c.is_repeat_purchaser)", "count(*)")} as repeat_share,
  count(*) filter (where c.has_repeat_within_90d) as repeat_within_90d,
  {_ratio("count(*) filter (where c.has_repeat_within_90d)", "count(*)")} as repeat_rate_90d,
  avg(c.total_purchases) as avg_total_purchases
from orders o join customers c on o.user_id = c.user_id where o.is_first_purchase group by 1""")

CUSTOMER_GROWTH_BY_MONTH_SQL = with_models("""
select month, count(*) filter (where here) as active_customers,
  count(*) filter (where here and month = first_month) as new_customers,
  count(*) filter (where here and month <> first_month and before) as retained_customers,
  count(*) filter (where here and month <> first_month and not before) as reactivated_customers,
  count(*) filter (where before and not here) as lapsed_customers
from (
  select m.month, b.first_month, list_contains(b.months, m.month) as here,
    list_contains(b.months, m.month - interval 1 month) as before
  from (select user_id, list(distinct date_trunc('month', order_created_at)) as months,
          min(date_trunc('month', order_created_at)) as first_month
        from orders where customer_purchase_number is not null and user_id is not null group by 1) b,
    (select unnest(generate_series(min(date_trunc('month', order_created_at)),
       max(date_trunc('month', order_created_at)), interval 1 month)) as month
     from orders where customer_purchase_number is not null and user_id is not null) m)
group by 1""")

ACTIVE_PLANS_BY_DAY_SQL = with_models("""
select cast(day as date) as day, order_destination_country, count(*) as active_plans,
  count(distinct user_id) as active_customers, count(*) filter (where day = last_day) as ending_plans
from (
  select user_id, order_destination_country,
    cast(order_created_at as date) + cast(order_package_validity_days - 1 as int) as last_day,
    unnest(generate_series(cast(order_created_at as date),
      cast(order_created_at as date) + cast(order_package_validity_days - 1 as int), interval 1 day)) as day
  from orders where order_is_completed and order_package_validity_days >= 1)
where day <= (select max(cast(order_created_at as date)) from orders) group by 1, 2""")

DESTINATIONS_BOUGHT_TOGETHER_SQL = with_models("""
select a.d as destination, b.d as other_destination, count(*) as customers_both,
  count(*) / any_value(a.n) as share, count(*) / any_value(a.n) / (any_value(b.n) / any_value(a.everyone)) as lift
from (select *, count(*) over (partition by d) as n, (select count(distinct user_id) from orders
        where customer_purchase_number is not null and order_destination_country is not null) as everyone
      from (select distinct user_id, order_destination_country as d from orders where customer_purchase_number is not null
              and user_id is not null and order_destination_country is not null)) a
join (select *, count(*) over (partition by d) as n
      from (select distinct user_id, order_destination_country as d from orders where customer_purchase_number is not null
              and user_id is not null and order_destination_country is not null)) b
  on a.user_id = b.user_id and a.d <> b.d group by 1, 2""")

EQUIVALENT_SQL = {
    "stage_orders": STAGE_ORDERS_SQL,
    "stage_users": STAGE_USERS_SQL,
    "stage_exchange_rates": STAGE_EXCHANGE_RATES_SQL,
    "latest_status": LATEST_STATUS_SQL,
    "stream_status_upsert": LATEST_STATUS_SQL,
    "orphan_order_users": ORPHAN_ORDER_USERS_SQL,
    "duplicate_status_keys": DUPLICATE_STATUS_KEYS_SQL,
    "unknown_status_values": UNKNOWN_STATUS_VALUES_SQL,
    "conflicting_status_ties": CONFLICTING_STATUS_TIES_SQL,
    "late_arrivals": LATE_ARRIVALS_SQL,
    "unparsed_package_labels": UNPARSED_PACKAGE_LABELS_SQL,
    "package_catalog": PACKAGE_CATALOG_SQL,
    "unconverted_orders": UNCONVERTED_ORDERS_SQL,
    "check_source_freshness": CHECK_SOURCE_FRESHNESS_SQL,
    "changed_users_in_window": CHANGED_USERS_IN_WINDOW_SQL,
    "snapshot_exchange_rates": SNAPSHOT_EXCHANGE_RATES_SQL,
    "rate_pull_coverage": RATE_PULL_COVERAGE_SQL,
    "convert_asof_rate": CONVERT_ASOF_RATE_SQL,
    "convert_open_snapshot_rate": CONVERT_OPEN_SNAPSHOT_RATE_SQL,
    "replay_old_window": REPLAY_OLD_WINDOW_SQL,
    "refund_lag_days": REFUND_LAG_DAYS_SQL,
    "merge_append_new_columns": MERGE_APPEND_NEW_COLUMNS_SQL,
}

# These read the enriched orders as a table named `orders_enriched`.
SQL_OVER_ENRICHED = {
    "orders_numbered": ORDERS_NUMBERED_SQL,
    "customer_rollup": CUSTOMER_ROLLUP_SQL,
    "build_orders_mart": ORDERS_MART_SQL,
    "order_metrics_by_month": ORDER_METRICS_BY_MONTH_SQL,
    "revenue_metrics_by_destination": REVENUE_METRICS_BY_DESTINATION_SQL,
    "purchase_metrics_by_channel": PURCHASE_METRICS_BY_CHANNEL_SQL,
    "orders_metrics_by_payment_method": ORDERS_METRICS_BY_PAYMENT_METHOD_SQL,
    "metric_drilldown_revenue": METRIC_DRILLDOWN_REVENUE_SQL,
    "metric_drilldown_orders": METRIC_DRILLDOWN_ORDERS_SQL,
    "metric_drilldown_customers": METRIC_DRILLDOWN_CUSTOMERS_SQL,
    "report_revenue_split": REPORT_REVENUE_SPLIT_SQL,
    "report_channel_breakdown": REPORT_CHANNEL_BREAKDOWN_SQL,
    "report_channel_vs_overall": REPORT_CHANNEL_VS_OVERALL_SQL,
    "cohort_retention_matrix": COHORT_RETENTION_MATRIX_SQL,
    "new_vs_repeat_revenue_by_month": NEW_VS_REPEAT_REVENUE_BY_MONTH_SQL,
    "repurchase_gap_by_channel": REPURCHASE_GAP_BY_CHANNEL_SQL,
    "destination_revenue_by_month": DESTINATION_REVENUE_BY_MONTH_SQL,
    "revenue_asof_vs_current_by_month": REVENUE_ASOF_VS_CURRENT_BY_MONTH_SQL,
    "history_of_changed_users": HISTORY_OF_CHANGED_USERS_SQL,
    "customer_growth_by_month": CUSTOMER_GROWTH_BY_MONTH_SQL,
    "active_plans_by_day": ACTIVE_PLANS_BY_DAY_SQL,
    "destinations_bought_together": DESTINATIONS_BOUGHT_TOGETHER_SQL,
}

# These read both marts' sources: `orders_enriched`, and the customers mart as a table named `customers`.
SQL_OVER_CUSTOMERS = {
    "customers_metrics_overall": CUSTOMERS_METRICS_OVERALL_SQL,
    "customers_metrics_by_cohort": CUSTOMERS_METRICS_BY_COHORT_SQL,
    "customers_metrics_by_channel_platform": CUSTOMERS_METRICS_BY_CHANNEL_PLATFORM_SQL,
    "customers_metrics_by_ip_country": CUSTOMERS_METRICS_BY_IP_COUNTRY_SQL,
    "purchase_buckets": PURCHASE_BUCKETS_SQL,
    "report_purchase_frequency": REPORT_PURCHASE_FREQUENCY_SQL,
    "report_buyer_segments": REPORT_BUYER_SEGMENTS_SQL,
    "report_second_purchase_days": REPORT_SECOND_PURCHASE_DAYS_SQL,
    "report_second_purchase_histogram": REPORT_SECOND_PURCHASE_HISTOGRAM_SQL,
    "repeat_rate_by_first_package": REPEAT_RATE_BY_FIRST_PACKAGE_SQL,
    "signup_to_first_purchase_by_channel": SIGNUP_TO_FIRST_PURCHASE_BY_CHANNEL_SQL,
    "repeat_rate_by_first_destination": REPEAT_RATE_BY_FIRST_DESTINATION_SQL,
    "repeat_rate_by_first_payment_method": REPEAT_RATE_BY_FIRST_PAYMENT_METHOD_SQL,
}
