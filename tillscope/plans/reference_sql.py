"""Reference SQL for the jobs, in DuckDB's dialect, over views named after the tables.

Each constant states what one job of :mod:`tillscope.plans.jobs` returns, as a
second, independent formulation used to test the Spark plans. The views are
``pos_lines``, ``pos_export_raw`` and ``uploads``.
"""

from __future__ import annotations

# The clean current lines: dated rows of uploads no later file replaces.
CURRENT_LINES = """
current_lines AS (
  SELECT line_id, upload_id, sales_date,
         coalesce(branch, 'N/A') AS branch,
         bill_number,
         coalesce(CASE WHEN isnan(nett_sales) THEN 0 ELSE nett_sales END, 0) AS nett_sales,
         coalesce(menu, 'N/A') AS menu,
         coalesce(CASE WHEN isnan(qty) THEN 0 ELSE qty END, 0) AS qty,
         coalesce(visit_purpose, 'N/A') AS visit_purpose,
         coalesce(payment_method, 'N/A') AS payment_method,
         sales_date_in, sales_date_out, order_time,
         coalesce(waiter, 'N/A') AS waiter,
         coalesce(CASE WHEN isnan(discount) THEN 0 ELSE discount END, 0) AS discount,
         coalesce(CASE WHEN isnan(bill_discount) THEN 0 ELSE bill_discount END, 0) AS bill_discount,
         coalesce(city, 'N/A') AS city
  FROM pos_lines
  WHERE sales_date IS NOT NULL
    AND upload_id NOT IN (SELECT replaces_upload_id FROM uploads WHERE replaces_upload_id IS NOT NULL)
)"""

# Prep lines: all kitchen times present, prep time 0..3600 s; hour filter applied by users.
PREP_ALL_DAY = """
prep_all_day AS (
  SELECT line_id, upload_id, branch, bill_number,
         CAST(hour(order_time) AS INTEGER) AS hour,
         date_diff('microsecond', sales_date_in, sales_date_out) / 1e6 AS prep_seconds
  FROM current_lines
  WHERE sales_date_in IS NOT NULL AND sales_date_out IS NOT NULL AND order_time IS NOT NULL
),
prep AS (
  SELECT * FROM prep_all_day
  WHERE prep_seconds BETWEEN 0 AND 3600 AND hour BETWEEN 9 AND 21
),
prep_any_hour AS (
  SELECT * FROM prep_all_day WHERE prep_seconds BETWEEN 0 AND 3600
)"""

WITH_LINES = "WITH " + CURRENT_LINES
WITH_PREP = "WITH " + CURRENT_LINES + "," + PREP_ALL_DAY

CURRENT_LINES_TABLE = WITH_LINES + "\nSELECT * FROM current_lines"

FILTER_DATES = WITH_LINES + """
SELECT * FROM current_lines
WHERE CAST(sales_date AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'"""

FILTER_BRANCHES = WITH_LINES + """
SELECT * FROM current_lines WHERE branch IN ('Dapur Senja Karangsari Pusat #00000')"""

PREP_TIMES = WITH_PREP + "\nSELECT line_id, upload_id, branch, bill_number, hour, prep_seconds FROM prep"

DIMENSION_VALUES = WITH_LINES + "\nSELECT DISTINCT branch FROM current_lines ORDER BY branch"

DATE_BOUNDS = WITH_LINES + """
SELECT min(sales_date) AS first_sale, max(sales_date) AS last_sale,
       CAST(min(sales_date) AS DATE) AS first_day, CAST(max(sales_date) AS DATE) AS last_day
FROM current_lines HAVING count(*) > 0"""

BRANCH_DATE_BOUNDS = WITH_LINES + """
SELECT branch, min(sales_date) AS first_sale, max(sales_date) AS last_sale,
       count(DISTINCT date_trunc('month', sales_date)) AS months
FROM current_lines GROUP BY branch"""

# Monthly sales per group; {keys} is '' or 'branch, '.
_MONTHLY = """
SELECT {keys}CAST(date_trunc('month', sales_date) AS DATE) AS month,
       sum(nett_sales) AS sales, count(DISTINCT bill_number) AS bills,
       CASE WHEN count(DISTINCT bill_number) > 0
            THEN sum(nett_sales) / count(DISTINCT bill_number) ELSE 0 END AS aov
FROM current_lines GROUP BY {keys}CAST(date_trunc('month', sales_date) AS DATE)"""

MONTHLY_SALES = WITH_LINES + _MONTHLY.format(keys="")
BRANCH_MONTHLY_SALES = WITH_LINES + _MONTHLY.format(keys="branch, ")

_CHANNELS = """
, ch AS (
  SELECT {keys}visit_purpose AS channel, sum(nett_sales) AS sales, count(DISTINCT bill_number) AS bills
  FROM current_lines GROUP BY {keys}visit_purpose
)
SELECT {keys}channel, sales, bills,
       CASE WHEN bills > 0 THEN sales / bills END AS aov,
       CASE WHEN sum(sales) OVER w <> 0 THEN sales / sum(sales) OVER w END AS sales_share,
       CAST(row_number() OVER (PARTITION BY {part} ORDER BY sales DESC, channel) AS INTEGER) AS sales_rank,
       CAST(row_number() OVER (PARTITION BY {part}
            ORDER BY CASE WHEN bills > 0 THEN sales / bills END DESC NULLS LAST, channel) AS INTEGER) AS aov_rank
FROM ch WINDOW w AS (PARTITION BY {part})"""

CHANNEL_PERFORMANCE = WITH_LINES + _CHANNELS.format(keys="", part="1")
BRANCH_CHANNEL_PERFORMANCE = WITH_LINES + _CHANNELS.format(keys="branch, ", part="branch")

CHANNEL_LEADERS = WITH_LINES + """
, ch AS (
  SELECT visit_purpose AS channel, sum(nett_sales) AS sales, count(DISTINCT bill_number) AS bills
  FROM current_lines GROUP BY visit_purpose
), cp AS (
  SELECT channel, sales, CASE WHEN bills > 0 THEN sales / bills END AS aov FROM ch
)
SELECT * FROM (
  SELECT 'top_sales' AS role, channel, sales AS value FROM cp ORDER BY sales DESC, channel LIMIT 1)
UNION ALL
SELECT * FROM (
  SELECT 'top_aov' AS role, channel, aov AS value FROM cp WHERE aov IS NOT NULL
  ORDER BY aov DESC, channel LIMIT 1)"""

BRANCH_CHANNEL_LEADERS = WITH_LINES + """
, ch AS (
  SELECT branch, visit_purpose AS channel, sum(nett_sales) AS sales, count(DISTINCT bill_number) AS bills
  FROM current_lines GROUP BY branch, visit_purpose
), cp AS (
  SELECT branch, channel, sales, CASE WHEN bills > 0 THEN sales / bills END AS aov FROM ch
)
SELECT branch, 'top_sales' AS role, arg_min(channel, (-sales, channel)) AS channel,
       max(sales) AS value FROM cp GROUP BY branch
UNION ALL
SELECT branch, 'top_aov' AS role, arg_min(channel, (-aov, channel)) AS channel,
       max(aov) AS value FROM cp WHERE aov IS NOT NULL GROUP BY branch"""

MENU_PERFORMANCE = WITH_LINES + """
SELECT menu, sum(qty) AS quantity, sum(nett_sales) AS sales FROM current_lines GROUP BY menu"""

MENU_PRICES = WITH_LINES + """
SELECT menu, sum(qty) AS quantity, sum(nett_sales) AS sales, sum(nett_sales) / sum(qty) AS avg_price
FROM current_lines GROUP BY menu HAVING sum(qty) > 0"""

_QUADRANTS = """
, items AS (
  SELECT {keys}menu, sum(qty) AS quantity, sum(nett_sales) AS sales FROM current_lines GROUP BY {keys}menu
), means AS (
  SELECT {keys}count(*) AS n, avg(quantity) AS mean_quantity, avg(sales) AS mean_sales
  FROM items GROUP BY {group}
), quadrants AS (
  SELECT {ikeys}i.menu, i.quantity, i.sales, m.mean_quantity, m.mean_sales,
         CASE WHEN i.quantity > m.mean_quantity AND i.sales > m.mean_sales THEN 'star'
              WHEN i.quantity > m.mean_quantity THEN 'workhorse'
              WHEN i.sales > m.mean_sales THEN 'puzzle'
              ELSE 'dog' END AS quadrant
  FROM items i JOIN means m ON {on}
  WHERE m.n >= 4
)"""

MENU_QUADRANTS = WITH_LINES + _QUADRANTS.format(keys="", group="ALL", ikeys="", on="TRUE") + \
    "\nSELECT * FROM quadrants"
BRANCH_MENU_QUADRANTS = WITH_LINES + _QUADRANTS.format(
    keys="branch, ", group="branch", ikeys="i.branch, ", on="i.branch = m.branch") + "\nSELECT * FROM quadrants"

MENU_LEADERS = WITH_LINES + _QUADRANTS.format(keys="", group="ALL", ikeys="", on="TRUE") + """
SELECT 'top_star' AS role, arg_min(menu, (-sales, menu)) AS menu,
       arg_min(quantity, (-sales, menu)) AS quantity, max(sales) AS sales
FROM quadrants WHERE quadrant = 'star' HAVING count(*) > 0
UNION ALL
SELECT 'top_workhorse', arg_min(menu, (-quantity, menu)), max(quantity), arg_min(sales, (-quantity, menu))
FROM quadrants WHERE quadrant = 'workhorse' HAVING count(*) > 0"""

BRANCH_MENU_LEADERS = WITH_LINES + _QUADRANTS.format(
    keys="branch, ", group="branch", ikeys="i.branch, ", on="i.branch = m.branch") + """
SELECT branch, 'top_star' AS role, arg_min(menu, (-sales, menu)) AS menu,
       arg_min(quantity, (-sales, menu)) AS quantity, max(sales) AS sales
FROM quadrants WHERE quadrant = 'star' GROUP BY branch
UNION ALL
SELECT branch, 'top_workhorse', arg_min(menu, (-quantity, menu)), max(quantity), arg_min(sales, (-quantity, menu))
FROM quadrants WHERE quadrant = 'workhorse' GROUP BY branch"""

BILL_TOTALS = WITH_LINES + """
SELECT bill_number, count(*) AS lines, sum(nett_sales) AS sales, bool_or(discount + bill_discount > 0) AS discounted
FROM current_lines WHERE bill_number IS NOT NULL GROUP BY bill_number"""

_HOURLY = """
SELECT {keys}hour, count(*) AS lines, avg(prep_seconds) AS avg_prep_seconds, count(DISTINCT bill_number) AS bills
FROM {source} GROUP BY {keys}hour"""

HOURLY_SERVICE = WITH_PREP + _HOURLY.format(keys="", source="prep")
HOURLY_SERVICE_ALL_DAY = WITH_PREP + _HOURLY.format(keys="", source="prep_any_hour")
BRANCH_HOURLY_SERVICE = WITH_PREP + _HOURLY.format(keys="branch, ", source="prep")

PREP_TIME_KPIS = WITH_PREP + """
SELECT count(*) AS lines, avg(prep_seconds) AS mean_seconds, min(prep_seconds) AS min_seconds,
       max(prep_seconds) AS max_seconds
FROM prep HAVING count(*) > 0"""

BRANCH_PREP_TIME_KPIS = WITH_PREP + """
SELECT branch, count(*) AS lines, avg(prep_seconds) AS mean_seconds, min(prep_seconds) AS min_seconds,
       max(prep_seconds) AS max_seconds
FROM prep GROUP BY branch"""

PEAK_HOURS = WITH_PREP + """
, hourly AS (""" + _HOURLY.format(keys="", source="prep") + """)
SELECT 'busiest' AS role, arg_min(hour, (-bills, hour)) AS hour, CAST(max(bills) AS DOUBLE) AS value
FROM hourly HAVING count(*) > 0
UNION ALL
SELECT 'slowest', arg_min(hour, (-avg_prep_seconds, hour)), max(avg_prep_seconds) FROM hourly HAVING count(*) > 0"""

BRANCH_PEAK_HOURS = WITH_PREP + """
, hourly AS (""" + _HOURLY.format(keys="branch, ", source="prep") + """)
SELECT branch, 'busiest' AS role, arg_min(hour, (-bills, hour)) AS hour, CAST(max(bills) AS DOUBLE) AS value
FROM hourly GROUP BY branch
UNION ALL
SELECT branch, 'slowest', arg_min(hour, (-avg_prep_seconds, hour)), max(avg_prep_seconds) FROM hourly GROUP BY branch"""

# Two-sided p of a t test on a correlation r with n - 2 degrees of freedom, as a
# finite series in c = 1 - r^2 (closed-form terms through lgamma).
_P_VALUE = """
CASE WHEN {r} IS NULL OR {n} < 3 THEN NULL
     WHEN abs({r}) >= 1 THEN 0.0
     ELSE greatest(0.0, CASE
       WHEN {n} - 2 = 1 THEN 1 - 2 / pi() * asin(abs({r}))
       WHEN ({n} - 2) % 2 = 0 THEN 1 - abs({r}) * list_sum(list_transform(range(0, ({n} - 2) // 2),
            lambda k: exp(k * ln(1 - {r} * {r}) + lgamma(k + 0.5) - lgamma(0.5) - lgamma(k + 1))))
       ELSE 1 - 2 / pi() * (asin(abs({r})) + abs({r}) * sqrt(1 - {r} * {r}) *
            list_sum(list_transform(range(0, ({n} - 2) // 2),
            lambda k: exp(k * ln(1 - {r} * {r}) + lgamma(k + 1) + lgamma(1.5) - lgamma(1) - lgamma(k + 1.5)))))
     END) END"""

_CORRELATION = """
, hourly AS (""" + _HOURLY.format(keys="{keys}", source="prep") + """),
ranked AS (
  SELECT {keys}hour, bills, avg_prep_seconds,
         rank() OVER (PARTITION BY {part} ORDER BY bills)
           + (count(*) OVER (PARTITION BY {part}, bills) - 1) / 2.0 AS rb,
         rank() OVER (PARTITION BY {part} ORDER BY avg_prep_seconds)
           + (count(*) OVER (PARTITION BY {part}, avg_prep_seconds) - 1) / 2.0 AS rp
  FROM hourly
), moments AS (
  SELECT {keys}count(*) AS hours, regr_sxy(rp, rb) AS sxy, regr_sxx(rp, rb) AS sxx, regr_syy(rp, rb) AS syy
  FROM ranked GROUP BY {group} HAVING count(*) >= 3
), rho AS (
  SELECT {keys}hours, CASE WHEN sxx > 0 AND syy > 0 THEN least(1.0, greatest(-1.0, sxy / sqrt(sxx * syy))) END AS rho
  FROM moments
), tested AS (
  SELECT {keys}hours, rho, """ + _P_VALUE.format(r="rho", n="hours") + """ AS p_value FROM rho
)
SELECT {keys}hours, rho, p_value,
       CASE WHEN rho IS NULL THEN NULL WHEN abs(rho) >= 0.7 THEN 'very_strong' WHEN abs(rho) >= 0.5 THEN 'strong'
            WHEN abs(rho) >= 0.3 THEN 'moderate' ELSE 'weak' END AS strength,
       coalesce(p_value < 0.05, false) AS significant
FROM tested"""

LOAD_CORRELATION = WITH_PREP + _CORRELATION.format(keys="", part="1", group="ALL")
BRANCH_LOAD_CORRELATION = WITH_PREP + _CORRELATION.format(keys="branch, ", part="branch", group="branch")

_WAITERS = """
SELECT {keys}waiter, sum(nett_sales) AS sales, count(DISTINCT bill_number) AS bills, sum(discount) AS discount,
       sum(nett_sales) / count(DISTINCT bill_number) AS aov,
       CASE WHEN sum(nett_sales) + sum(discount) = 0 THEN CASE WHEN sum(discount) = 0 THEN 0.0 END
            ELSE sum(discount) / (sum(nett_sales) + sum(discount)) END AS discount_rate
FROM current_lines GROUP BY {keys}waiter HAVING count(DISTINCT bill_number) > 0"""

WAITER_PERFORMANCE = WITH_LINES + _WAITERS.format(keys="")
BRANCH_WAITER_PERFORMANCE = WITH_LINES + _WAITERS.format(keys="branch, ")

WAITER_LEADERS = WITH_LINES + ", w AS (" + _WAITERS.format(keys="") + """)
SELECT 'sales' AS measure, arg_min(waiter, (-sales, waiter)) AS waiter, max(sales) AS value FROM w HAVING count(*) > 0
UNION ALL
SELECT 'aov', arg_min(waiter, (-aov, waiter)), max(aov) FROM w HAVING count(*) > 0
UNION ALL
SELECT 'discount_rate', arg_min(waiter, (-discount_rate, waiter)), max(discount_rate)
FROM w WHERE discount_rate > 0 HAVING count(*) > 0"""

BRANCH_WAITER_LEADERS = WITH_LINES + ", w AS (" + _WAITERS.format(keys="branch, ") + """)
SELECT branch, 'sales' AS measure, arg_min(waiter, (-sales, waiter)) AS waiter, max(sales) AS value
FROM w GROUP BY branch
UNION ALL
SELECT branch, 'aov', arg_min(waiter, (-aov, waiter)), max(aov) FROM w GROUP BY branch
UNION ALL
SELECT branch, 'discount_rate', arg_min(waiter, (-discount_rate, waiter)), max(discount_rate)
FROM w WHERE discount_rate > 0 GROUP BY branch"""

_DISCOUNTS = """
, bills AS (
  SELECT {keys}bill_number, sum(nett_sales) AS sales, bool_or(discount + bill_discount > 0) AS discounted
  FROM current_lines WHERE bill_number IS NOT NULL GROUP BY {keys}bill_number
), s AS (
  SELECT {keys}count(*) FILTER (WHERE discounted) AS bills_with, count(*) FILTER (WHERE NOT discounted) AS bills_without,
         avg(sales) FILTER (WHERE discounted) AS avg_with, avg(sales) FILTER (WHERE NOT discounted) AS avg_without
  FROM bills GROUP BY {group}
), u AS (
  SELECT *, CASE WHEN avg_without <> 0 THEN (avg_with - avg_without) / avg_without END AS uplift
  FROM s WHERE bills_with > 0 AND bills_without > 0
)
SELECT {keys}bills_with, bills_without, avg_with, avg_without, uplift,
       CASE WHEN uplift > 0.05 THEN 'effective' WHEN uplift IS NOT NULL THEN 'cannibalization_risk' END AS verdict
FROM u"""

DISCOUNT_EFFECTIVENESS = WITH_LINES + _DISCOUNTS.format(keys="", group="ALL")
BRANCH_DISCOUNT_EFFECTIVENESS = WITH_LINES + _DISCOUNTS.format(keys="branch, ", group="branch")

_CITIES = """
, cities AS (
  SELECT city, sum(nett_sales) AS sales, count(DISTINCT bill_number) AS bills FROM {source} GROUP BY city
), city_performance AS (
  SELECT city, sales, bills, sales / bills AS aov FROM cities
  WHERE bills > 0 AND (SELECT count(*) FROM cities) >= 2
)"""

CITY_PERFORMANCE = WITH_LINES + _CITIES.format(source="current_lines") + "\nSELECT * FROM city_performance"

TOP_CITIES = WITH_LINES + _CITIES.format(source="current_lines") + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY sales DESC, city) AS INTEGER) AS city_rank, city, sales, bills, aov
  FROM city_performance) WHERE city_rank <= 3"""

CITY_TOP_ITEMS = WITH_LINES + _CITIES.format(source="current_lines") + """
, top AS (
  SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY sales DESC, city) AS INTEGER) AS city_rank, city
                 FROM city_performance) WHERE city_rank <= 3
), items AS (
  SELECT l.city, t.city_rank, l.menu, sum(l.qty) AS quantity
  FROM current_lines l JOIN top t ON l.city = t.city GROUP BY l.city, t.city_rank, l.menu
)
SELECT city, city_rank, item_rank, menu, quantity FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY city ORDER BY quantity DESC, menu) AS INTEGER) AS item_rank
  FROM items) WHERE item_rank <= 5"""

# Monthly series with positions and per-series context; {keys} is '' or 'branch, '.
_SERIES = """
, monthly AS (""" + _MONTHLY + """),
long AS (
  SELECT {keys}month, 'sales' AS metric, CAST(sales AS DOUBLE) AS value FROM monthly
  UNION ALL SELECT {keys}month, 'bills', CAST(bills AS DOUBLE) FROM monthly
  UNION ALL SELECT {keys}month, 'aov', CAST(aov AS DOUBLE) FROM monthly
), series AS (
  SELECT {keys}metric, month, value,
         row_number() OVER (PARTITION BY {keys}metric ORDER BY month) - 1 AS position,
         count(*) OVER (PARTITION BY {keys}metric) AS months,
         min(value) OVER (PARTITION BY {keys}metric) = max(value) OVER (PARTITION BY {keys}metric) AS constant,
         lag(value, 3) OVER (PARTITION BY {keys}metric ORDER BY month) AS value_3_back,
         lag(month, 12) OVER (PARTITION BY {keys}metric ORDER BY month) AS base_month,
         lag(value, 12) OVER (PARTITION BY {keys}metric ORDER BY month) AS base_value,
         avg(value) OVER (PARTITION BY {keys}metric ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS ma3
  FROM long
), facts0 AS (
  SELECT {keys}metric, count(*) AS months, bool_and(constant) AS constant,
         regr_slope(value, position) AS slope0, regr_intercept(value, position) AS intercept0,
         regr_sxy(value, position) AS sxy, regr_sxx(value, position) AS sxx, regr_syy(value, position) AS syy,
         arg_max(month, position) AS last_month, arg_max(value, position) AS last_value,
         arg_max(value_3_back, position) AS value_3_back,
         arg_max(base_month, position) AS base_month, arg_max(base_value, position) AS base_value,
         arg_min(month, (-value, month)) AS best_month0, max(value) AS best_value0,
         arg_min(month, (value, month)) AS worst_month0, min(value) AS worst_value0
  FROM series GROUP BY {keys}metric
), facts1 AS (
  SELECT *, months >= 3 AND NOT constant AS measurable,
         CASE WHEN sxx > 0 AND syy > 0 THEN least(1.0, greatest(-1.0, sxy / sqrt(sxx * syy))) END AS r
  FROM facts0
), facts AS (
  SELECT {keys}metric, months, constant,
         CASE WHEN measurable THEN slope0 END AS slope,
         CASE WHEN measurable THEN intercept0 END AS intercept,
         CASE WHEN measurable THEN """ + _P_VALUE.format(r="r", n="months") + """ END AS p_value,
         last_month, last_value, base_month, base_value,
         CASE WHEN base_value > 0 THEN (last_value - base_value) / base_value END AS change,
         CASE WHEN months >= 4 AND NOT constant THEN
              CASE WHEN last_value > value_3_back THEN 'positive' ELSE 'slowing' END END AS momentum,
         CASE WHEN measurable THEN best_month0 END AS best_month,
         CASE WHEN measurable THEN best_value0 END AS best_value,
         CASE WHEN measurable THEN worst_month0 END AS worst_month,
         CASE WHEN measurable THEN worst_value0 END AS worst_value
  FROM facts1
), tests AS (
  SELECT *, CASE WHEN months < 3 THEN 'insufficient' WHEN constant THEN 'constant'
                 WHEN p_value < 0.05 THEN CASE WHEN slope > 0 THEN 'increasing' ELSE 'decreasing' END
                 ELSE 'stable' END AS status
  FROM facts
), components AS (
  SELECT {keys}metric AS component,
         CAST(CASE status WHEN 'increasing' THEN 2 WHEN 'decreasing' THEN -2 ELSE 0 END AS INTEGER) AS trend_points,
         CAST(CASE momentum WHEN 'positive' THEN 1 WHEN 'slowing' THEN -1 ELSE 0 END AS INTEGER) AS momentum_points
  FROM tests WHERE months >= 3
  UNION ALL
  SELECT {keys}'yoy', CAST(CASE WHEN change > 0.15 THEN 2 WHEN change > 0.05 THEN 1 WHEN change < -0.15 THEN -2
                              WHEN change < -0.05 THEN -1 ELSE 0 END AS INTEGER), 0
  FROM tests WHERE months >= 3 AND metric = 'sales'
)"""


def _series(keys: str) -> str:
    return WITH_LINES + _SERIES.format(keys=keys)


TREND_TEST = _series("") + "\nSELECT metric, months, slope, intercept, p_value, status FROM tests"
BRANCH_TREND_TESTS = _series("branch, ") + \
    "\nSELECT branch, metric, months, slope, intercept, p_value, status FROM tests"

LATEST_MONTH_KPIS = WITH_LINES + ", monthly AS (" + _MONTHLY.format(keys="") + """),
lagged AS (
  SELECT month, lag(month) OVER (ORDER BY month) AS prev_month, sales, bills, aov,
         CASE WHEN lag(sales) OVER (ORDER BY month) > 0
              THEN (sales - lag(sales) OVER (ORDER BY month)) / lag(sales) OVER (ORDER BY month) END AS sales_change,
         CASE WHEN lag(bills) OVER (ORDER BY month) > 0
              THEN (bills - lag(bills) OVER (ORDER BY month)) / lag(bills) OVER (ORDER BY month) END AS bills_change,
         CASE WHEN lag(aov) OVER (ORDER BY month) > 0
              THEN (aov - lag(aov) OVER (ORDER BY month)) / lag(aov) OVER (ORDER BY month) END AS aov_change
  FROM monthly
)
SELECT * FROM lagged ORDER BY month DESC LIMIT 1"""

BRANCH_LATEST_MONTH_KPIS = WITH_LINES + ", monthly AS (" + _MONTHLY.format(keys="branch, ") + """),
lagged AS (
  SELECT branch, month, lag(month) OVER w AS prev_month, sales, bills, aov,
         CASE WHEN lag(sales) OVER w > 0 THEN (sales - lag(sales) OVER w) / lag(sales) OVER w END AS sales_change,
         CASE WHEN lag(bills) OVER w > 0 THEN (bills - lag(bills) OVER w) / lag(bills) OVER w END AS bills_change,
         CASE WHEN lag(aov) OVER w > 0 THEN (aov - lag(aov) OVER w) / lag(aov) OVER w END AS aov_change,
         row_number() OVER (PARTITION BY branch ORDER BY month DESC) AS back
  FROM monthly WINDOW w AS (PARTITION BY branch ORDER BY month)
)
SELECT branch, month, prev_month, sales, bills, aov, sales_change, bills_change, aov_change
FROM lagged WHERE back = 1"""

YEAR_OVER_YEAR = _series("") + \
    "\nSELECT metric, last_month, last_value, base_month, base_value, change FROM tests"
BRANCH_YEAR_OVER_YEAR = _series("branch, ") + \
    "\nSELECT branch, metric, last_month, last_value, base_month, base_value, change FROM tests"

MOVING_AVERAGE = _series("") + """
SELECT metric, month, value, CASE WHEN months >= 4 AND NOT constant THEN ma3 END AS ma3 FROM series"""
BRANCH_MOVING_AVERAGE = _series("branch, ") + """
SELECT branch, metric, month, value, CASE WHEN months >= 4 AND NOT constant THEN ma3 END AS ma3 FROM series"""

MOMENTUM = _series("") + "\nSELECT metric, momentum FROM tests"

TREND_LINE = _series("") + """
SELECT s.metric, s.month, CAST(s.position AS INTEGER) AS position, s.value, t.slope * s.position + t.intercept AS fitted
FROM series s JOIN tests t ON s.metric = t.metric"""

BEST_WORST_MONTH = _series("") + \
    "\nSELECT metric, best_month, best_value, worst_month, worst_value FROM tests"

HEALTH_COMPONENTS = _series("") + """
SELECT component, trend_points, momentum_points, CAST(trend_points + momentum_points AS INTEGER) AS points
FROM components"""

_BAND = """CASE WHEN score > 5 THEN 'very_good' WHEN score >= 2 THEN 'good'
                WHEN score <= -5 THEN 'alert' ELSE 'needs_attention' END"""

HEALTH_SCORE = _series("") + """
, s AS (SELECT CAST(sum(trend_points + momentum_points) AS INTEGER) AS score FROM components HAVING count(*) > 0)
SELECT score, """ + _BAND + " AS status FROM s"

_BRANCH_HEALTH = """
, s AS (
  SELECT branch, CAST(sum(trend_points + momentum_points) AS INTEGER) AS score,
         CAST(max(trend_points + momentum_points) FILTER (WHERE component = 'sales') AS INTEGER) AS sales_points,
         CAST(max(trend_points + momentum_points) FILTER (WHERE component = 'bills') AS INTEGER) AS bills_points,
         CAST(max(trend_points + momentum_points) FILTER (WHERE component = 'aov') AS INTEGER) AS aov_points,
         CAST(max(trend_points + momentum_points) FILTER (WHERE component = 'yoy') AS INTEGER) AS yoy_points
  FROM components GROUP BY branch
)
SELECT branch, score, """ + _BAND + """ AS status, sales_points, bills_points, aov_points, yoy_points FROM s"""

BRANCH_HEALTH_SCORES = _series("branch, ") + _BRANCH_HEALTH

# Each line counts in every month of its branch from its own month on.
BRANCH_HEALTH_HISTORY = WITH_LINES + """, lines_so_far AS (
  SELECT l.*, m.as_of
  FROM current_lines l JOIN (
    SELECT DISTINCT branch, CAST(date_trunc('month', sales_date) AS DATE) AS as_of FROM current_lines
  ) m ON l.branch = m.branch AND date_trunc('month', l.sales_date) <= m.as_of
)""" + _SERIES.format(keys="branch, as_of, ").replace("current_lines", "lines_so_far") + _BRANCH_HEALTH.replace(
    "GROUP BY branch", "GROUP BY branch, as_of").replace("SELECT branch, CAST", "SELECT branch, as_of, CAST").replace(
    "SELECT branch, score", "SELECT branch, as_of AS month, score")

_DRIVER = """
, st AS (
  SELECT {keys}max(status) FILTER (WHERE metric = 'sales') AS sales_status,
         max(status) FILTER (WHERE metric = 'bills') AS bills_status,
         max(status) FILTER (WHERE metric = 'aov') AS aov_status
  FROM tests WHERE months >= 3 GROUP BY {group}
)
SELECT {keys}sales_status, bills_status, aov_status,
       CASE WHEN sales_status = 'increasing' AND aov_status = 'increasing' AND bills_status <> 'increasing' THEN 'aov_led'
            WHEN sales_status = 'increasing' AND bills_status = 'increasing' AND aov_status = 'decreasing' THEN 'volume_led'
            WHEN sales_status = 'decreasing' AND bills_status = 'increasing' AND aov_status = 'decreasing' THEN 'aov_erosion'
       END AS driver
FROM st"""

GROWTH_DRIVER = _series("") + _DRIVER.format(keys="", group="ALL")
BRANCH_GROWTH_DRIVER = _series("branch, ") + _DRIVER.format(keys="branch, ", group="branch")

# Parsed text export: strict numbers and date-times, 'N/A' for null text.
_NUM = """CASE WHEN regexp_full_match({c}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
               AND NOT isinf(TRY_CAST({c} AS DOUBLE)) THEN TRY_CAST({c} AS DOUBLE) ELSE 0.0 END"""
_TS = """CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                AND NOT starts_with({c}, '0000')
              THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S')
              WHEN regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}')
                AND substr({c}, 7, 4) <> '0000'
              THEN try_strptime({c}, '%d/%m/%Y %H:%M') END"""
_CLOCK = """CASE WHEN regexp_full_match({c}, '[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                   AND TRY_CAST(substr({c}, 1, 2) AS INTEGER) <= 23 AND TRY_CAST(substr({c}, 4, 2) AS INTEGER) <= 59
                   AND TRY_CAST(substr({c}, 7, 2) AS INTEGER) <= 59 THEN {c} END"""

COERCE_TIMESTAMPS = f"""
SELECT row_id,
       {_TS.format(c="tgl_transaksi")} AS sales_date,
       {_TS.format(c="sales_date_in")} AS sales_date_in,
       {_TS.format(c="sales_date_out")} AS sales_date_out,
       CAST(substr({_CLOCK.format(c="jam_pesanan")}, 1, 2) AS INTEGER) AS order_hour
FROM pos_export_raw"""

COERCE_MEASURES = f"""
SELECT row_id, {_NUM.format(c="kuantitas")} AS qty, {_NUM.format(c="penjualan_bersih")} AS nett_sales,
       {_NUM.format(c="diskon_per_item")} AS discount, {_NUM.format(c="bill_discount")} AS bill_discount
FROM pos_export_raw"""

FILL_DIMENSIONS = """
SELECT row_id, coalesce(nama_cabang, 'N/A') AS branch, no_struk_bill AS bill_number,
       coalesce(nama_item_menu, 'N/A') AS menu, coalesce(saluran_penjualan, 'N/A') AS visit_purpose,
       coalesce(metode_pembayaran, 'N/A') AS payment_method, coalesce(waiter, 'N/A') AS waiter,
       coalesce(kota, 'N/A') AS city
FROM pos_export_raw"""

EXPORT_LINES = f"""
export_lines AS (
  SELECT * FROM (
    SELECT row_id, upload_id,
           {_TS.format(c="tgl_transaksi")} AS sales_date,
           coalesce(nama_cabang, 'N/A') AS branch, no_struk_bill AS bill_number,
           {_NUM.format(c="penjualan_bersih")} AS nett_sales,
           coalesce(nama_item_menu, 'N/A') AS menu,
           {_NUM.format(c="kuantitas")} AS qty,
           coalesce(saluran_penjualan, 'N/A') AS visit_purpose,
           coalesce(metode_pembayaran, 'N/A') AS payment_method,
           {_TS.format(c="sales_date_in")} AS sales_date_in,
           {_TS.format(c="sales_date_out")} AS sales_date_out,
           jam_pesanan,
           coalesce(waiter, 'N/A') AS waiter,
           {_NUM.format(c="diskon_per_item")} AS discount,
           {_NUM.format(c="bill_discount")} AS bill_discount,
           coalesce(kota, 'N/A') AS city
    FROM pos_export_raw)
  WHERE sales_date IS NOT NULL
), parsed_export AS (
  SELECT row_id, upload_id, sales_date, branch, bill_number, nett_sales, menu, qty, visit_purpose,
         payment_method, sales_date_in, sales_date_out,
         try_strptime(strftime(sales_date, '%Y-%m-%d') || ' ' || {_CLOCK.format(c="jam_pesanan")},
                      '%Y-%m-%d %H:%M:%S') AS order_time,
         waiter, discount, bill_discount, city
  FROM export_lines
)"""

INGEST_RAW_EXPORT = "WITH " + EXPORT_LINES + "\nSELECT * FROM parsed_export"

UPLOAD_AUDIT = """
WITH delivered AS (
  SELECT upload_id, count(*) AS rows, count(*) FILTER (WHERE sales_date IS NULL) AS undated_rows,
         min(sales_date) AS first_sale, max(sales_date) AS last_sale
  FROM (SELECT upload_id, sales_date FROM pos_lines
        UNION ALL
        SELECT upload_id, """ + _TS.format(c="tgl_transaksi") + """ FROM pos_export_raw)
  GROUP BY upload_id
), replaced AS (
  SELECT replaces_upload_id AS upload_id, min(upload_id) AS replaced_by FROM uploads
  WHERE replaces_upload_id IS NOT NULL GROUP BY replaces_upload_id
)
SELECT u.upload_id, u.source_system, u.uploaded_at, coalesce(d.rows, 0) AS rows,
       coalesce(d.undated_rows, 0) AS undated_rows, d.first_sale, d.last_sale, r.replaced_by,
       r.replaced_by IS NULL AS current
FROM uploads u LEFT JOIN delivered d ON u.upload_id = d.upload_id LEFT JOIN replaced r ON u.upload_id = r.upload_id"""

_FILE_LINES = """SELECT DISTINCT u.upload_id, u.replaces_upload_id, {columns}
  FROM uploads u JOIN pos_lines p ON p.upload_id = u.{file} WHERE u.replaces_upload_id IS NOT NULL"""
_LINE_COLUMNS = "p.* EXCLUDE (upload_id, exported_at)"

# Lines as rows: what only one file has, or both with other values.
UPLOAD_CORRECTIONS = f"""
WITH new_file AS ({_FILE_LINES.format(columns=_LINE_COLUMNS, file="upload_id")}),
old_file AS ({_FILE_LINES.format(columns=_LINE_COLUMNS, file="replaces_upload_id")}),
n AS (SELECT * FROM new_file EXCEPT SELECT * FROM old_file),
o AS (SELECT * FROM old_file EXCEPT SELECT * FROM new_file)
SELECT upload_id, replaces_upload_id, line_id,
       CASE WHEN o.found IS NULL THEN 'added' WHEN n.found IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.qty AS old_qty, n.qty AS new_qty, o.nett_sales AS old_nett_sales, n.nett_sales AS new_nett_sales
FROM (SELECT *, TRUE AS found FROM n) n FULL JOIN (SELECT *, TRUE AS found FROM o) o
  USING (upload_id, replaces_upload_id, line_id)"""

ALL_LINES = CURRENT_LINES + ", " + EXPORT_LINES + """,
all_lines AS (
  SELECT 'till_v2' AS source, line_id AS id, upload_id, sales_date, branch, bill_number, nett_sales, menu, qty,
         visit_purpose, payment_method, sales_date_in, sales_date_out, order_time, waiter, discount,
         bill_discount, city
  FROM current_lines
  UNION ALL
  SELECT 'legacy_text', row_id, upload_id, sales_date, branch, bill_number, nett_sales, menu, qty,
         visit_purpose, payment_method, sales_date_in, sales_date_out, order_time, waiter, discount,
         bill_discount, city
  FROM parsed_export
)"""

ALL_SOURCES_LINES = "WITH " + ALL_LINES + "\nSELECT * FROM all_lines"

ALL_SOURCES_MONTHLY_SALES = "WITH " + ALL_LINES + _MONTHLY.format(keys="").replace("current_lines", "all_lines")

ALL_SOURCES_CITY_PERFORMANCE = "WITH " + ALL_LINES + _CITIES.format(source="all_lines") + \
    "\nSELECT * FROM city_performance"

ALL_SOURCES_BRANCH_HEALTH = ("WITH " + ALL_LINES + _SERIES.format(keys="branch, ").replace(
    "FROM current_lines", "FROM all_lines") + _BRANCH_HEALTH)

# Every job with a reference formulation, by job name.
_NAMES = """,
spelt AS (
  SELECT role, value, lines, CASE WHEN role = 'menu' AND plain LIKE '%)' AND contains(plain, '(') THEN trim(split_part(plain, '(', 1)) ELSE plain END AS spelling
  FROM (SELECT role, value, count(*) AS lines, trim(regexp_replace(value, '\\s+', ' ', 'g')) AS plain
        FROM (UNPIVOT current_lines ON branch, menu, visit_purpose, payment_method, waiter, city INTO NAME role VALUE value) GROUP BY role, value)
),
names AS (
  SELECT role, value, first_value(spelling) OVER (PARTITION BY role, same ORDER BY spelling_lines DESC, spelling) AS name, lines
  FROM (SELECT *, nfc_normalize(lower(spelling)) AS same, sum(lines) OVER (PARTITION BY role, spelling) AS spelling_lines FROM spelt)
)"""
UNIFY_NAMES = WITH_LINES + _NAMES + "\nSELECT role, value, name, lines FROM names"

_JUDGED = _NAMES + """,
named AS (
  SELECT l.* REPLACE (m.name AS menu, b.name AS branch), l.branch AS own_branch,
         CASE WHEN qty <> 0 AND nett_sales <> 0 THEN abs(nett_sales / qty) END AS unit_price
  FROM current_lines l JOIN names m ON m.role = 'menu' AND m.value = l.menu JOIN names b ON b.role = 'branch' AND b.value = l.branch
),
judged AS (SELECT *, median(unit_price) OVER (PARTITION BY menu) AS typical_price FROM named)"""
IMPLAUSIBLE_SALES = WITH_LINES + _JUDGED + """
SELECT line_id, upload_id, sales_date, own_branch AS branch, menu, qty, nett_sales, typical_price, typical_price * qty AS expected_sales
FROM judged WHERE unit_price > 10 * typical_price"""

PRICE_CHANGE_EFFECTS = WITH_LINES + _JUDGED + """,
plausible AS (
  SELECT branch, menu, CAST(date_trunc('month', sales_date) AS DATE) AS month, qty, nett_sales, discount
  FROM judged WHERE coalesce(unit_price <= 10 * typical_price, TRUE)
),
changes AS (
  SELECT *, lag(new_price) OVER (PARTITION BY branch, menu ORDER BY month) AS old_price
  FROM (SELECT branch, menu, month, median((nett_sales + discount) / qty) AS new_price FROM plausible
        WHERE nett_sales > 0 AND qty > 0 GROUP BY ALL)
),
items AS (SELECT branch, menu, month, sum(qty) AS qty FROM plausible GROUP BY ALL),
branches AS (SELECT branch, month, sum(qty) AS qty FROM plausible GROUP BY ALL)
SELECT branch, menu, month, old_price, new_price,
  coalesce((SELECT sum(qty) FROM items i WHERE i.branch = c.branch AND i.menu = c.menu AND i.month < c.month AND i.month >= c.month - INTERVAL 3 MONTH), 0) AS quantity_before,
  coalesce((SELECT sum(qty) FROM items i WHERE i.branch = c.branch AND i.menu = c.menu AND i.month >= c.month AND i.month < c.month + INTERVAL 3 MONTH), 0) AS quantity_after,
  coalesce((SELECT sum(qty) FROM branches i WHERE i.branch = c.branch AND i.month < c.month AND i.month >= c.month - INTERVAL 3 MONTH), 0) AS branch_before,
  coalesce((SELECT sum(qty) FROM branches i WHERE i.branch = c.branch AND i.month >= c.month AND i.month < c.month + INTERVAL 3 MONTH), 0) AS branch_after
FROM changes c WHERE abs(new_price - old_price) >= 1"""

MENU_BUNDLES = BRANCH_MENU_QUADRANTS.replace("WITH ", "WITH quadrants AS (WITH ", 1) + """),
""" + CURRENT_LINES + """,
on_bill AS (SELECT DISTINCT branch, bill_number, menu FROM current_lines WHERE bill_number IS NOT NULL),
of_item AS (SELECT branch, menu, count(*) AS bills FROM on_bill GROUP BY ALL),
of_branch AS (SELECT branch, count(DISTINCT bill_number) AS bills FROM on_bill GROUP BY ALL)
SELECT w.branch, w.menu AS workhorse, p.menu AS partner, any_value(a.bills) AS workhorse_bills, any_value(b.bills) AS partner_bills, count(*) AS bills_together,
       count(*) * any_value(n.bills) / (any_value(a.bills) * any_value(b.bills)) AS lift
FROM on_bill w JOIN quadrants q ON q.branch = w.branch AND q.menu = w.menu AND q.quadrant = 'workhorse'
JOIN on_bill p ON p.branch = w.branch AND p.bill_number = w.bill_number AND p.menu <> w.menu
JOIN of_item a ON a.branch = w.branch AND a.menu = w.menu JOIN of_item b ON b.branch = p.branch AND b.menu = p.menu JOIN of_branch n ON n.branch = w.branch
GROUP BY w.branch, w.menu, p.menu"""

BY_JOB = {
    "current_lines": CURRENT_LINES_TABLE,
    "filter_dates": FILTER_DATES,
    "filter_branches": FILTER_BRANCHES,
    "prep_times": PREP_TIMES,
    "dimension_values": DIMENSION_VALUES,
    "date_bounds": DATE_BOUNDS,
    "branch_date_bounds": BRANCH_DATE_BOUNDS,
    "monthly_sales": MONTHLY_SALES,
    "branch_monthly_sales": BRANCH_MONTHLY_SALES,
    "channel_performance": CHANNEL_PERFORMANCE,
    "branch_channel_performance": BRANCH_CHANNEL_PERFORMANCE,
    "channel_leaders": CHANNEL_LEADERS,
    "branch_channel_leaders": BRANCH_CHANNEL_LEADERS,
    "menu_performance": MENU_PERFORMANCE,
    "menu_prices": MENU_PRICES,
    "menu_quadrants": MENU_QUADRANTS,
    "branch_menu_quadrants": BRANCH_MENU_QUADRANTS,
    "unify_names": UNIFY_NAMES,
    "implausible_sales": IMPLAUSIBLE_SALES,
    "price_change_effects": PRICE_CHANGE_EFFECTS,
    "menu_bundles": MENU_BUNDLES,
    "menu_leaders": MENU_LEADERS,
    "branch_menu_leaders": BRANCH_MENU_LEADERS,
    "bill_totals": BILL_TOTALS,
    "hourly_service": HOURLY_SERVICE,
    "hourly_service_all_day": HOURLY_SERVICE_ALL_DAY,
    "branch_hourly_service": BRANCH_HOURLY_SERVICE,
    "prep_time_kpis": PREP_TIME_KPIS,
    "branch_prep_time_kpis": BRANCH_PREP_TIME_KPIS,
    "peak_hours": PEAK_HOURS,
    "load_correlation": LOAD_CORRELATION,
    "branch_load_correlation": BRANCH_LOAD_CORRELATION,
    "waiter_performance": WAITER_PERFORMANCE,
    "branch_waiter_performance": BRANCH_WAITER_PERFORMANCE,
    "waiter_leaders": WAITER_LEADERS,
    "branch_waiter_leaders": BRANCH_WAITER_LEADERS,
    "branch_peak_hours": BRANCH_PEAK_HOURS,
    "discount_effectiveness": DISCOUNT_EFFECTIVENESS,
    "branch_discount_effectiveness": BRANCH_DISCOUNT_EFFECTIVENESS,
    "city_performance": CITY_PERFORMANCE,
    "top_cities": TOP_CITIES,
    "city_top_items": CITY_TOP_ITEMS,
    "trend_test": TREND_TEST,
    "branch_trend_tests": BRANCH_TREND_TESTS,
    "latest_month_kpis": LATEST_MONTH_KPIS,
    "branch_latest_month_kpis": BRANCH_LATEST_MONTH_KPIS,
    "year_over_year": YEAR_OVER_YEAR,
    "branch_year_over_year": BRANCH_YEAR_OVER_YEAR,
    "moving_average": MOVING_AVERAGE,
    "branch_moving_average": BRANCH_MOVING_AVERAGE,
    "momentum": MOMENTUM,
    "trend_line": TREND_LINE,
    "best_worst_month": BEST_WORST_MONTH,
    "health_components": HEALTH_COMPONENTS,
    "health_score": HEALTH_SCORE,
    "branch_health_scores": BRANCH_HEALTH_SCORES,
    "growth_driver": GROWTH_DRIVER,
    "branch_growth_driver": BRANCH_GROWTH_DRIVER,
    "coerce_timestamps": COERCE_TIMESTAMPS,
    "coerce_measures": COERCE_MEASURES,
    "fill_dimensions": FILL_DIMENSIONS,
    "ingest_raw_export": INGEST_RAW_EXPORT,
    "upload_audit": UPLOAD_AUDIT,
    "upload_corrections": UPLOAD_CORRECTIONS,
    "branch_health_history": BRANCH_HEALTH_HISTORY,
    "all_sources_lines": ALL_SOURCES_LINES,
    "all_sources_monthly_sales": ALL_SOURCES_MONTHLY_SALES,
    "all_sources_city_performance": ALL_SOURCES_CITY_PERFORMANCE,
    "all_sources_branch_health": ALL_SOURCES_BRANCH_HEALTH,
}
