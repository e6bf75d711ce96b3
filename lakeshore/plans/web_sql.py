"""DuckDB reference SQL for the clickstream queries."""

from lakeshore.plans.common_sql import day, instant, json_or_null, json_string_field

_EVENT_FIELDS = (
    "visitor_id",
    "customer_id",
    "event_type",
    "sku",
    "channel",
    "transaction_id",
)

STREAM_CLEAN_EVENTS = f"""
SELECT DISTINCT {json_string_field("j", "event_id")} AS event_id, message_id, published_at,
       {instant("j ->> '$.event_time'")} AS event_ts,
       {", ".join(f"{json_string_field('j', name)} AS {name}" for name in _EVENT_FIELDS)}
FROM (SELECT *, {json_or_null("payload")} AS j FROM web_events)
WHERE event_id IS NOT NULL AND event_ts IS NOT NULL
"""

STREAM_CLEAN_WEB_EVENTS = f"""
SELECT * FROM ({STREAM_CLEAN_EVENTS})
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY message_id) = 1
"""

_CLEAN_EVENTS_CTE = f"clean AS MATERIALIZED ({STREAM_CLEAN_WEB_EVENTS})"

STREAM_RAW_BACKUP = f"SELECT *, {day('published_at')} AS ingest_date FROM web_events"

STREAM_HOURLY_TRAFFIC = f"""
WITH {_CLEAN_EVENTS_CTE}
SELECT date_trunc('hour', event_ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start, event_type,
       count(*) AS n_events, count(DISTINCT visitor_id) AS n_visitors,
       count(*) FILTER (published_at > event_ts + INTERVAL 1 HOUR) AS n_late
FROM clean GROUP BY ALL
"""

STREAM_VISITOR_SESSIONS = f"""
WITH {_CLEAN_EVENTS_CTE},
marked AS (
    SELECT *, coalesce(event_ts > INTERVAL 30 MINUTE
        + lag(event_ts) OVER (PARTITION BY visitor_id ORDER BY event_ts), true) AS opens
    FROM clean WHERE visitor_id IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY visitor_id ORDER BY event_ts) AS number
    FROM marked)
SELECT visitor_id, min(event_ts) AS session_start, max(event_ts) AS session_end,
       count(*) AS n_events, count(*) FILTER (event_type = 'purchase') AS n_purchases
FROM numbered GROUP BY visitor_id, number
"""

STREAM_ABANDONED_CARTS = f"""
WITH {_CLEAN_EVENTS_CTE}
SELECT event_id, visitor_id, customer_id, sku, event_ts AS added_at FROM clean c
WHERE event_type = 'add_to_cart' AND visitor_id IS NOT NULL AND NOT EXISTS (
    FROM clean p WHERE p.visitor_id = c.visitor_id AND p.event_type = 'purchase'
    AND p.event_ts BETWEEN c.event_ts AND c.event_ts + INTERVAL 24 HOUR)
"""

STREAM_ENRICH_EVENTS = f"""
WITH {_CLEAN_EVENTS_CTE}
SELECT event_id, event_ts, e.customer_id, customer_sk, segment, country
FROM clean e LEFT JOIN dim_customers d ON d.customer_id = e.customer_id
 AND start_date <= event_ts AND coalesce(end_date, 'infinity') > event_ts
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY start_date DESC, customer_sk DESC) = 1
"""


def _funnel_step_cte(name: str, event_type: str, previous_step: str) -> str:
    return f"""{name} AS (
    SELECT visitor_id, event_date, min(event_ts) AS reached
    FROM visits JOIN {previous_step} p USING (visitor_id, event_date)
    WHERE event_type = '{event_type}' AND event_ts >= p.reached GROUP BY ALL)"""


CONVERSION_FUNNEL = f"""
WITH {_CLEAN_EVENTS_CTE},
visits AS (SELECT *, {day("event_ts")} AS event_date FROM clean WHERE visitor_id IS NOT NULL),
came AS (SELECT visitor_id, event_date, min(event_ts) AS reached FROM visits GROUP BY ALL),
{_funnel_step_cte("viewed", "product_view", "came")},
{_funnel_step_cte("carted", "add_to_cart", "viewed")},
{_funnel_step_cte("checked_out", "checkout", "carted")},
{_funnel_step_cte("purchased", "purchase", "checked_out")}
SELECT event_date, count(*) AS n_visitors, count(viewed.reached) AS n_viewed,
       count(carted.reached) AS n_carted, count(checked_out.reached) AS n_checked_out,
       count(purchased.reached) AS n_purchased
FROM came LEFT JOIN viewed USING (visitor_id, event_date)
LEFT JOIN carted USING (visitor_id, event_date)
LEFT JOIN checked_out USING (visitor_id, event_date)
LEFT JOIN purchased USING (visitor_id, event_date)
GROUP BY event_date
"""

WEB_REVENUE_BY_CHANNEL = f"""
WITH {_CLEAN_EVENTS_CTE},
purchases AS (
    FROM clean WHERE event_type = 'purchase' AND transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY event_ts, message_id) = 1),
credited AS (
    SELECT transaction_id, {day("event_ts")} AS purchase_date,
           (SELECT channel FROM clean e
            WHERE e.visitor_id = p.visitor_id AND e.channel IS NOT NULL
              AND e.event_ts BETWEEN p.event_ts - INTERVAL 168 HOUR AND p.event_ts
            ORDER BY e.event_ts DESC, e.message_id DESC LIMIT 1) AS channel
    FROM purchases p)
SELECT purchase_date, channel, count(DISTINCT transaction_id) AS n_purchases,
       count(*) FILTER (ingested_at IS NULL) AS n_unmatched,
       coalesce(sum(item_qty * item_unit_price), 0) AS revenue
FROM credited LEFT JOIN transaction_items USING (transaction_id) GROUP BY ALL
"""

STITCH_VISITOR_IDENTITIES = f"""
WITH RECURSIVE {_CLEAN_EVENTS_CTE},
logins AS (SELECT DISTINCT visitor_id, customer_id FROM clean WHERE visitor_id IS NOT NULL),
labels(visitor_id, label) AS (
    SELECT visitor_id, visitor_id FROM logins
    UNION
    SELECT b.visitor_id, label
    FROM labels JOIN logins a USING (visitor_id) JOIN logins b USING (customer_id)
    WHERE label < b.visitor_id),
members AS (SELECT visitor_id, min(label) AS identity_id FROM labels GROUP BY visitor_id),
sizes AS (
    SELECT identity_id, count(DISTINCT visitor_id) AS n_visitors,
           count(DISTINCT customer_id) AS n_customers
    FROM members JOIN logins USING (visitor_id) GROUP BY identity_id)
SELECT visitor_id, identity_id, n_visitors, n_customers FROM members JOIN sizes USING (identity_id)
"""
