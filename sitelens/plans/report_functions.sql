-- The reports as SQL table functions with parameters.
--
-- They read temporary views that hold one row per stored row and need no aggregation:
-- log_rows (the event log with its standard parameters and order lifted into columns),
-- item_rows (one row per item of an ecommerce event), ad_spend and media_budget.
-- Dates are filtered on plain columns, so the filter reaches the stored files.

CREATE OR REPLACE TEMPORARY FUNCTION utc_day(millis BIGINT) RETURNS DATE
RETURN date_add(DATE'1970-01-01', CAST(floor(millis / 86400000) AS INT));

CREATE OR REPLACE TEMPORARY FUNCTION elapsed_days(later BIGINT, earlier BIGINT) RETURNS BIGINT
RETURN CAST((later - earlier) DIV 86400000 AS BIGINT);

CREATE OR REPLACE TEMPORARY FUNCTION session_measures(start_date DATE, end_date DATE) RETURNS TABLE
RETURN
SELECT *,
       CAST(CASE WHEN page_views >= 2 OR coalesce(session_duration_sec, 0) >= 10 OR purchases >= 1 THEN 1 ELSE 0 END AS BIGINT) AS engaged_session
FROM (
  SELECT session_id, min(client_id) AS client_id, min(session_date) AS session_date,
         count(*) AS events,
         count_if(event_name = 'page_view') AS page_views,
         count_if(event_name = 'purchase') AS purchases,
         count_if(event_name = 'refund') AS refunds,
         coalesce(CAST(sum(try_cast(order_value AS DECIMAL(38, 9))) FILTER (WHERE event_name = 'purchase') AS DOUBLE), 0D) AS purchase_revenue,
         coalesce(CAST(sum(try_cast(order_value AS DECIMAL(38, 9))) FILTER (WHERE event_name = 'refund') AS DOUBLE), 0D) AS refund_revenue,
         CAST(max_by(session_end_timestamp - session_start_timestamp,
                     CASE WHEN event_origin = 'Website' AND session_end_timestamp IS NOT NULL THEN event_order END) / 1000D AS BIGINT) AS session_duration_sec,
         min_by(struct(session_campaign, session_campaign_id), event_order) AS first
  FROM log_rows
  WHERE session_date BETWEEN start_date AND end_date
  GROUP BY session_id
);

CREATE OR REPLACE TEMPORARY FUNCTION sessions(start_date DATE, end_date DATE) RETURNS TABLE
RETURN
SELECT session_id, client_id, session_date, events, page_views, purchases, refunds, purchase_revenue, refund_revenue,
       session_duration_sec, engaged_session
FROM session_measures(start_date, end_date);

CREATE OR REPLACE TEMPORARY FUNCTION consents(start_date DATE, end_date DATE) RETURNS TABLE
RETURN
SELECT session_id, consent_name, CASE WHEN updated IS NULL THEN 'No' ELSE 'Yes' END AS consent_expressed, consent_state,
       CAST(CASE WHEN consent_state = 'Granted' THEN 1 END AS BIGINT) AS value_int_accepted,
       CAST(CASE WHEN consent_state = 'Denied' THEN 1 END AS BIGINT) AS value_int_denied,
       updated AS consent_timestamp
FROM (
  SELECT session_id,
         min(CASE WHEN consent_type = 'Update' THEN event_timestamp END) AS updated,
         min_by(ad_user_data, CASE WHEN consent_type = 'Update' AND ad_user_data IS NOT NULL THEN event_order END) AS session_ad_user_data,
         min_by(ad_personalization, CASE WHEN consent_type = 'Update' AND ad_personalization IS NOT NULL THEN event_order END) AS session_ad_personalization,
         min_by(ad_storage, CASE WHEN consent_type = 'Update' AND ad_storage IS NOT NULL THEN event_order END) AS session_ad_storage,
         min_by(analytics_storage, CASE WHEN consent_type = 'Update' AND analytics_storage IS NOT NULL THEN event_order END) AS session_analytics_storage,
         min_by(functionality_storage, CASE WHEN consent_type = 'Update' AND functionality_storage IS NOT NULL THEN event_order END) AS session_functionality_storage,
         min_by(personalization_storage, CASE WHEN consent_type = 'Update' AND personalization_storage IS NOT NULL THEN event_order END) AS session_personalization_storage,
         min_by(security_storage, CASE WHEN consent_type = 'Update' AND security_storage IS NOT NULL THEN event_order END) AS session_security_storage
  FROM log_rows
  WHERE session_date BETWEEN start_date AND end_date
  GROUP BY session_id
) UNPIVOT INCLUDE NULLS (consent_state FOR consent_name IN (
  session_ad_user_data, session_ad_personalization, session_ad_storage, session_analytics_storage,
  session_functionality_storage, session_personalization_storage, session_security_storage
));

CREATE OR REPLACE TEMPORARY FUNCTION pages(start_date DATE, end_date DATE) RETURNS TABLE
RETURN
SELECT page_id, session_id, page_load_timestamp,
       CAST(dense_rank() OVER (PARTITION BY session_id ORDER BY page_load_timestamp NULLS FIRST) AS BIGINT) AS page_view_number,
       page_unload_timestamp,
       CAST((page_unload_timestamp - first_event) / 1000D AS BIGINT) AS time_on_page,
       page_status_code, load_time / 1000D AS page_load_time_sec, page_views
FROM (
  SELECT session_id, page_id, max(page_load_timestamp) AS page_load_timestamp,
         max(event_timestamp) FILTER (WHERE event_origin = 'Website') AS page_unload_timestamp,
         min(event_timestamp) AS first_event, max(page_status_code) AS page_status_code,
         max(total_page_load_time) AS load_time, count_if(event_name = 'page_view') AS page_views
  FROM log_rows
  WHERE session_date BETWEEN start_date AND end_date
  GROUP BY session_id, page_id
);

CREATE OR REPLACE TEMPORARY FUNCTION ec_funnel_pivot(start_date DATE, end_date DATE) RETURNS TABLE
RETURN
SELECT session_id, pos + 1L AS step_number, steps[pos] AS step,
       CASE WHEN reached > pos THEN client_id END AS step_client_id,
       reached > pos AS reached_step,
       CASE WHEN reached > pos + 1 THEN client_id END AS next_step_client_id
FROM (
  SELECT session_id, client_id, steps,
         -- Steps reached in a closed funnel: all before the first one that is missing.
         coalesce(array_position(transform(steps, s -> s = 'session_start' OR array_contains(names, s)), false) - 1, 8) AS found,
         CASE WHEN found < 0 THEN 8 ELSE found END AS reached
  FROM (
    SELECT session_id, min(client_id) AS client_id, collect_set(event_name) AS names,
           array('session_start', 'view_item', 'add_to_cart', 'view_cart', 'begin_checkout', 'add_shipping_info',
                 'add_payment_info', 'purchase') AS steps
    FROM log_rows
    WHERE session_date BETWEEN start_date AND end_date
    GROUP BY session_id
  )
) LATERAL VIEW explode(sequence(0, 7)) AS pos;

CREATE OR REPLACE TEMPORARY FUNCTION ec_funnel(start_date DATE, end_date DATE) RETURNS TABLE
RETURN
SELECT session_id, max(step_client_id) AS client_id,
       max(step_client_id) FILTER (WHERE step_number = 1) AS session_start_client_id,
       max(step_client_id) FILTER (WHERE step_number = 2) AS view_item_client_id,
       max(step_client_id) FILTER (WHERE step_number = 3) AS add_to_cart_client_id,
       max(step_client_id) FILTER (WHERE step_number = 4) AS view_cart_client_id,
       max(step_client_id) FILTER (WHERE step_number = 5) AS begin_checkout_client_id,
       max(step_client_id) FILTER (WHERE step_number = 6) AS add_shipping_info_client_id,
       max(step_client_id) FILTER (WHERE step_number = 7) AS add_payment_info_client_id,
       max(step_client_id) FILTER (WHERE step_number = 8) AS purchase_client_id
FROM ec_funnel_pivot(start_date, end_date)
GROUP BY session_id;

CREATE OR REPLACE TEMPORARY FUNCTION ec_products(start_date DATE, end_date DATE) RETURNS TABLE
RETURN
SELECT event_id, event_name, item_id, CAST(sum(quantity) AS BIGINT) AS quantity,
       CAST(sum(try_cast(item_revenue AS DECIMAL(38, 9))) AS DOUBLE) AS item_revenue,
       count(*) AS entries,
       CASE WHEN event_name = 'purchase' THEN count(*) ELSE 0L END AS unique_item_purchases
FROM item_rows
WHERE session_date BETWEEN start_date AND end_date
GROUP BY event_id, event_name, item_id;

CREATE OR REPLACE TEMPORARY FUNCTION ec_transactions(start_date DATE, end_date DATE) RETURNS TABLE
RETURN
WITH orders AS (
  SELECT event_id, event_name, session_id, CASE WHEN order.transaction_id <> '' THEN order.transaction_id END AS transaction_id, order
  FROM log_rows
  WHERE session_date BETWEEN start_date AND end_date AND event_name IN ('purchase', 'refund')
), repeats AS (
  SELECT transaction_id AS id, count_if(event_name = 'purchase') AS purchases, count_if(event_name = 'refund') AS refunds
  FROM orders WHERE transaction_id IS NOT NULL GROUP BY transaction_id
)
SELECT event_id, event_name, session_id, transaction_id,
       try_cast(order.value AS DOUBLE) AS value, try_cast(order.tax AS DOUBLE) AS tax, try_cast(order.shipping AS DOUBLE) AS shipping,
       order.currency AS currency, order.coupon AS coupon,
       CASE WHEN transaction_id IS NULL THEN 1L ELSE 0L END AS missing_transaction_id,
       coalesce(purchases, 0L) AS duplicate_purchase, coalesce(refunds, 0L) AS duplicate_refund
FROM orders LEFT JOIN repeats ON transaction_id = id;

CREATE OR REPLACE TEMPORARY FUNCTION user_measures(start_date DATE, end_date DATE, as_of DATE) RETURNS TABLE
RETURN
SELECT *, CAST(datediff(as_of, date_add(DATE'1970-01-01', CAST(floor(last_purchase / 86400000) AS INT))) AS BIGINT) AS days_from_last_purchase
FROM (SELECT client_id, user_id, count(*) AS sessions, CAST(sum(purchases) AS BIGINT) AS purchases, CAST(sum(refunds) AS BIGINT) AS refunds,
       coalesce(CAST(sum(try_cast(item_revenue AS DECIMAL(38, 9))) AS DOUBLE), 0D) AS item_revenue,
       coalesce(CAST(sum(try_cast(refund_item_revenue AS DECIMAL(38, 9))) AS DOUBLE), 0D) AS refund_item_revenue,
       CASE WHEN sum(purchases) = 1 THEN 'New customer' WHEN sum(purchases) > 1 THEN 'Returning customer' ELSE 'Not customer' END AS customer_type,
       max(last_purchase) AS last_purchase
FROM (
  SELECT session_id, min(client_id) AS client_id,
         max_by(user_id, CASE WHEN user_id IS NOT NULL THEN event_order END) AS user_id,
         -- Twin events of one order count once, their items each time.
         count(DISTINCT CASE WHEN event_name = 'purchase' THEN struct(event_timestamp, order.transaction_id) END) AS purchases,
         count(DISTINCT CASE WHEN event_name = 'refund' THEN struct(event_timestamp, order.transaction_id) END) AS refunds,
         CAST(sum(try_cast(CASE WHEN event_name = 'purchase' THEN items_total END AS DECIMAL(38, 9))) AS DOUBLE) AS item_revenue,
         CAST(sum(try_cast(CASE WHEN event_name = 'refund' THEN items_total END AS DECIMAL(38, 9))) AS DOUBLE) AS refund_item_revenue,
         max(CASE WHEN event_name = 'purchase' THEN event_timestamp END) AS last_purchase
  FROM log_rows
  WHERE user_date BETWEEN start_date AND end_date
  GROUP BY session_id
)
GROUP BY client_id, user_id);

CREATE OR REPLACE TEMPORARY FUNCTION users(start_date DATE, end_date DATE, as_of DATE DEFAULT current_date()) RETURNS TABLE
RETURN
SELECT client_id, user_id, sessions, purchases, refunds, item_revenue, customer_type, days_from_last_purchase
FROM user_measures(start_date, end_date, as_of);

CREATE OR REPLACE TEMPORARY FUNCTION users_rfm(
  start_date DATE, end_date DATE, churn_window_days INT DEFAULT 90, r_weight DOUBLE DEFAULT 1, f_weight DOUBLE DEFAULT 1,
  m_weight DOUBLE DEFAULT 1, as_of DATE DEFAULT current_date()
) RETURNS TABLE
RETURN
WITH keyed AS (
  SELECT struct(client_id, user_id, days_from_last_purchase) AS row,
         array(CAST(-days_from_last_purchase AS DOUBLE), CAST(purchases AS DOUBLE),
               CAST(CAST(item_revenue AS DECIMAL(28, 9)) - CAST(refund_item_revenue AS DECIMAL(28, 9)) AS DOUBLE)) AS keys
  FROM user_measures(start_date, end_date, as_of)
  WHERE purchases >= 1
), {percent_ranks},
scored AS (
  SELECT row.*, CAST(least(5, floor(ranks[0] * 5) + 1) AS BIGINT) AS r_score, CAST(least(5, floor(ranks[1] * 5) + 1) AS BIGINT) AS f_score,
         CAST(least(5, floor(ranks[2] * 5) + 1) AS BIGINT) AS m_score,
         try_divide(ranks[0] * 100 * r_weight + ranks[1] * 100 * f_weight + ranks[2] * 100 * m_weight, r_weight + f_weight + m_weight) * 0.05D AS weighted_score
  FROM ranked
)
SELECT client_id, user_id, r_score, f_score, m_score, concat(r_score, f_score, m_score) AS rfm_code, weighted_score,
       CASE WHEN weighted_score >= 4 THEN '4 - Top' WHEN weighted_score >= 3 THEN '3 - High' WHEN weighted_score >= 2 THEN '2 - Regular' ELSE '1 - Low' END AS value_segment,
       CASE WHEN r_score >= 4 AND f_score >= 4 THEN '8 - Champions'
            WHEN r_score = 3 AND f_score >= 4 THEN '7 - Loyal Customers'
            WHEN r_score >= 4 AND f_score >= 2 THEN '6 - Potential Loyalists'
            WHEN r_score = 5 THEN '5 - New Customers'
            WHEN r_score = 4 THEN '4 - Promising'
            WHEN r_score = 3 OR r_score = 2 AND f_score IN (2, 3) THEN '3 - Needs Attention'
            WHEN r_score = 2 AND f_score >= 4 OR r_score = 1 AND f_score >= 3 THEN '2 - At Risk'
            ELSE '1 - Hibernating' END AS behavior_segment,
       CASE WHEN days_from_last_purchase > churn_window_days THEN 'Churned' ELSE 'Active' END AS lifecycle
FROM scored;

CREATE OR REPLACE TEMPORARY FUNCTION campaigns(start_date DATE, end_date DATE) RETURNS TABLE
RETURN
WITH visits AS (
  SELECT session_date, first.session_campaign AS campaign, first.session_campaign_id AS campaign_id, count(*) AS sessions,
         CAST(sum(try_cast(purchase_revenue AS DECIMAL(38, 9))) AS DOUBLE) AS purchase_revenue
  FROM session_measures(start_date, end_date)
  WHERE first.session_campaign IS NOT NULL
  GROUP BY 1, 2, 3
), costs AS (
  SELECT date, campaign, campaign_id, CAST(sum(try_cast(cost AS DECIMAL(38, 9))) AS DOUBLE) AS spend,
         CAST(sum(impression) AS DOUBLE) AS impression, CAST(sum(click) AS DOUBLE) AS click
  FROM ad_spend
  WHERE date BETWEEN start_date AND end_date AND campaign IS NOT NULL
  GROUP BY date, campaign, campaign_id
)
SELECT coalesce(v.session_date, c.date) AS date, coalesce(v.campaign, c.campaign) AS campaign,
       CASE WHEN v.session_date IS NULL THEN c.campaign_id ELSE v.campaign_id END AS campaign_id,
       coalesce(v.sessions, 0L) AS sessions, coalesce(v.purchase_revenue, 0D) AS purchase_revenue, coalesce(c.spend, 0D) AS spend,
       coalesce(c.impression, 0D) AS impression, coalesce(c.click, 0D) AS click,
       coalesce(try_divide(coalesce(v.purchase_revenue, 0D), c.spend), 0D) AS roas
FROM visits v FULL JOIN costs c
  ON v.session_date = c.date AND v.campaign = c.campaign AND coalesce(v.campaign_id, '') = coalesce(c.campaign_id, '');

CREATE OR REPLACE TEMPORARY FUNCTION media_plan(start_date DATE, end_date DATE) RETURNS TABLE
RETURN
WITH planned AS (
  SELECT date_format(date, 'yyyy-MM') AS year_month, full_campaign_name AS campaign,
         CAST(sum(try_cast(coalesce(budget, 0D) AS DECIMAL(38, 9))) AS DOUBLE) AS budget
  FROM media_budget
  WHERE date BETWEEN start_date AND end_date AND full_campaign_name IS NOT NULL
  GROUP BY 1, 2
), spent AS (
  SELECT date_format(date, 'yyyy-MM') AS year_month, campaign, CAST(sum(try_cast(cost AS DECIMAL(38, 9))) AS DOUBLE) AS spend
  FROM ad_spend
  WHERE date BETWEEN start_date AND end_date AND campaign IS NOT NULL
  GROUP BY 1, 2
)
SELECT year_month, substring(year_month, 1, 4) AS year, substring(year_month, 6, 2) AS month, campaign, budget, coalesce(spend, 0D) AS spend,
       get_campaign_part(campaign, 'campaign_year') AS campaign_year, get_campaign_part(campaign, 'campaign_country') AS campaign_country,
       get_campaign_part(campaign, 'campaign_funnel_stage') AS campaign_funnel_stage, get_campaign_part(campaign, 'campaign_platform') AS campaign_platform,
       get_campaign_part(campaign, 'campaign_type') AS campaign_type,
       get_campaign_part(campaign, 'campaign_marketing_objective') AS campaign_marketing_objective,
       get_campaign_part(campaign, 'campaign_name') AS campaign_name
FROM planned LEFT JOIN spent USING (year_month, campaign);

CREATE OR REPLACE TEMPORARY FUNCTION conversion_rows(start_date DATE, end_date DATE, conversion STRING) RETURNS TABLE
RETURN
SELECT conv, count(*) AS copies
FROM (
  SELECT struct(event_id AS conversion_id, event_date AS conversion_date, event_timestamp AS conversion_timestamp, client_id,
                CASE WHEN event_name = 'purchase' THEN coalesce(order_value, 0D) ELSE 0D END AS conversion_revenue,
                substring_index(user_tld_source, '.', 1) AS first_click_source, user_channel_grouping AS first_click_channel_grouping,
                substring_index(session_tld_source, '.', 1) AS last_click_source, session_channel_grouping AS last_click_channel_grouping) AS conv
  FROM log_rows
  WHERE session_date BETWEEN start_date AND end_date AND event_name = conversion
)
GROUP BY conv;

CREATE OR REPLACE TEMPORARY FUNCTION touches(start_date DATE, end_date DATE, lookback_days INT) RETURNS TABLE
RETURN
SELECT session_id, traffic.source, traffic.channel_grouping, start.client_id, start.session_start_timestamp
FROM (
  SELECT session_id, min_by(struct(substring_index(session_tld_source, '.', 1) AS source, session_channel_grouping AS channel_grouping), event_order) AS traffic,
         collect_set(struct(client_id, session_start_timestamp)) AS starts
  FROM log_rows
  WHERE session_date BETWEEN date_sub(start_date, lookback_days) AND end_date
  GROUP BY session_id
) LATERAL VIEW explode(starts) AS start;

CREATE OR REPLACE TEMPORARY FUNCTION single_touches(start_date DATE, end_date DATE, conversion STRING, lookback_days INT) RETURNS TABLE
RETURN
WITH marks AS (
  SELECT client_id, session_start_timestamp AS at, utc_day(session_start_timestamp) AS day, struct(session_start_timestamp, session_id, source, channel_grouping) AS touch,
         NULL AS conv, 0L AS copies
  FROM touches(start_date, end_date, lookback_days)
  WHERE source <> 'direct' AND channel_grouping <> 'direct' AND session_start_timestamp IS NOT NULL
  UNION ALL
  SELECT conv.client_id, conv.conversion_timestamp, utc_day(conv.conversion_timestamp), NULL, conv, copies
  FROM conversion_rows(start_date, end_date, conversion)
), days AS (
  -- The latest touch before each day, so that no window holds more than one row per client and day.
  SELECT client_id, day, last(max(touch), true) OVER (PARTITION BY client_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
  FROM marks GROUP BY client_id, day
), same_day AS (
  SELECT client_id, day, conv, copies,
         last(touch, true) OVER (PARTITION BY client_id, day ORDER BY at, conv IS NOT NULL, touch ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS touch
  FROM marks
)
SELECT conv.*, copies, coalesce(last_touch.source, conv.last_click_source) AS last_click_non_direct_source,
       coalesce(last_touch.channel_grouping, conv.last_click_channel_grouping) AS last_click_non_direct_channel_grouping
FROM (
  SELECT conv, copies, coalesce(touch, CASE WHEN datediff(day, utc_day(earlier.session_start_timestamp)) <= lookback_days THEN earlier END) AS last_touch
  FROM same_day JOIN days USING (client_id, day)
  WHERE conv IS NOT NULL
);

CREATE OR REPLACE TEMPORARY FUNCTION attribution_single_touch(
  start_date DATE, end_date DATE, conversion STRING DEFAULT 'purchase', lookback_days INT DEFAULT 30
) RETURNS TABLE
RETURN
SELECT conversion_id, client_id, conversion_timestamp, conversion_revenue, first_click_source, first_click_channel_grouping,
       last_click_source, last_click_channel_grouping, last_click_non_direct_source, last_click_non_direct_channel_grouping
FROM single_touches(start_date, end_date, conversion, lookback_days) LATERAL VIEW explode(sequence(1L, copies)) AS copy;

CREATE OR REPLACE TEMPORARY FUNCTION multi_touches(start_date DATE, end_date DATE, conversion STRING, lookback_days INT) RETURNS TABLE
RETURN
WITH days AS (
  SELECT conv, copies, day
  FROM (SELECT conv, copies, sequence(date_sub(utc_day(conv.conversion_timestamp), lookback_days), utc_day(conv.conversion_timestamp)) AS reach
        FROM conversion_rows(start_date, end_date, conversion)) LATERAL VIEW explode(reach) AS day
), path AS (
  SELECT conv, copies, session_id, source, channel_grouping,
         row_number() OVER (PARTITION BY conv ORDER BY session_start_timestamp, session_id) AS number,
         count(*) OVER (PARTITION BY conv) AS touchpoints,
         floor((conv.conversion_timestamp - session_start_timestamp) / 1000) / 86400D AS days_before_conversion
  FROM days JOIN touches(start_date, end_date, lookback_days) t
    ON conv.client_id = t.client_id AND day = utc_day(session_start_timestamp) AND session_start_timestamp <= conv.conversion_timestamp
)
SELECT *, 1D / touchpoints AS linear,
       pow(0.5D, days_before_conversion / 7D) / sum(pow(0.5D, days_before_conversion / 7D)) OVER (PARTITION BY conv) AS time_decay,
       CASE WHEN touchpoints = 1 THEN 1D WHEN touchpoints = 2 THEN 0.5D WHEN number IN (1, touchpoints) THEN 0.4D ELSE 0.2D / (touchpoints - 2) END AS position_based
FROM path;

CREATE OR REPLACE TEMPORARY FUNCTION attribution_multi_touch(
  start_date DATE, end_date DATE, conversion STRING DEFAULT 'purchase', lookback_days INT DEFAULT 30
) RETURNS TABLE
RETURN
SELECT conv.conversion_id, CAST(number AS BIGINT) AS touchpoint_number, touchpoints AS touchpoint_count, session_id, days_before_conversion,
       linear AS linear_attribution_credit, linear * conv.conversion_revenue AS linear_attributed_revenue,
       time_decay AS time_decay_attribution_credit, time_decay * conv.conversion_revenue AS time_decay_attributed_revenue,
       position_based AS position_based_attribution_credit, position_based * conv.conversion_revenue AS position_based_attributed_revenue
FROM multi_touches(start_date, end_date, conversion, lookback_days) LATERAL VIEW explode(sequence(1L, copies)) AS copy;

CREATE OR REPLACE TEMPORARY FUNCTION attribution_comparison(
  start_date DATE, end_date DATE, conversion STRING DEFAULT 'purchase', lookback_days INT DEFAULT 30
) RETURNS TABLE
RETURN
SELECT conversion_date, channel AS channel_grouping, origin AS source, model AS attribution_model_name, type AS attribution_model_type,
       sum(credit * copies) AS attributed_conversions, sum(credit * conversion_revenue * copies) AS attributed_revenue
FROM (
  SELECT conversion_date, conversion_revenue, copies, 'single_touch' AS type, c.*
  FROM single_touches(start_date, end_date, conversion, lookback_days) LATERAL VIEW stack(3,
    'first_click', first_click_channel_grouping, first_click_source, 1D,
    'last_click', last_click_channel_grouping, last_click_source, 1D,
    'last_click_non_direct', last_click_non_direct_channel_grouping, last_click_non_direct_source, 1D
  ) c AS model, channel, origin, credit
  UNION ALL
  SELECT conv.conversion_date, conv.conversion_revenue, copies, 'multi_touch', c.*
  FROM multi_touches(start_date, end_date, conversion, lookback_days) LATERAL VIEW stack(3,
    'linear', channel_grouping, source, linear,
    'time_decay', channel_grouping, source, time_decay,
    'position_based', channel_grouping, source, position_based
  ) c AS model, channel, origin, credit
)
GROUP BY ALL;

CREATE OR REPLACE TEMPORARY FUNCTION events_debug(start_date DATE, end_date DATE) RETURNS TABLE
RETURN
WITH scoped AS (SELECT * FROM log_rows WHERE event_date BETWEEN start_date AND end_date),
clients AS (SELECT client_id, max_by(user_data, event_order) AS latest_user_data FROM scoped GROUP BY client_id),
visits AS (SELECT session_id, max_by(session_data, event_order) AS latest_session_data FROM scoped GROUP BY session_id)
SELECT user_date, session_date, page_date, event_date, client_id, session_id, page_id, event_id,
       latest_user_data AS user_data, latest_session_data AS session_data, page_data, event_data,
       CAST(dense_rank() OVER (PARTITION BY session_id ORDER BY page_load_timestamp NULLS FIRST) AS BIGINT) AS page_view_number,
       timestamp_millis(event_timestamp) AS event_datetime, event_timestamp, event_origin, event_name,
       CAST(rank() OVER (PARTITION BY session_id ORDER BY event_timestamp) AS BIGINT) AS event_number,
       order.transaction_id AS transaction_id, order.items AS items,
       array_sort(filter(json_entries, e -> e.source <> 'datalayer')) AS ecommerce_data,
       array_sort(filter(json_entries, e -> e.source = 'datalayer')) AS datalayer_data,
       consent_data
FROM scoped LEFT JOIN clients USING (client_id) LEFT JOIN visits USING (session_id);

CREATE OR REPLACE TEMPORARY FUNCTION events(start_date DATE, end_date DATE, date_scope STRING DEFAULT 'session', as_of DATE DEFAULT current_date()) RETURNS TABLE
RETURN
WITH scoped AS (
  SELECT * FROM log_rows
  WHERE CASE date_scope WHEN 'user' THEN user_date WHEN 'session' THEN session_date WHEN 'page' THEN page_date WHEN 'event' THEN event_date END
        BETWEEN start_date AND end_date
), clients AS (SELECT client_id, max_by(user_last_session_timestamp, event_order) AS latest FROM scoped GROUP BY client_id),
visits AS (
  SELECT session_id, max_by(user_id, CASE WHEN user_id IS NOT NULL THEN event_order END) AS user_id,
         {session_end}
         max_by(session_start_timestamp, CASE WHEN event_origin <> 'Streaming Protocol' AND session_end_timestamp IS NOT NULL AND session_start_timestamp IS NOT NULL THEN event_order END) AS end_start
  FROM scoped GROUP BY session_id
), views AS (
  SELECT session_id, page_id, max(event_timestamp) FILTER (WHERE event_origin <> 'Streaming Protocol') AS page_unload_timestamp, min(event_timestamp) AS first_event
  FROM scoped GROUP BY session_id, page_id
)
SELECT client_id, user_date, session_id, session_date, page_id, page_date, event_name, event_id, event_date, event_timestamp, event_origin,
       {lifted}
       v.user_id, latest AS user_last_session_timestamp,
       CASE WHEN session_number = 1 THEN 'new_user' WHEN session_number > 1 THEN 'returning_user' END AS user_type,
       CASE WHEN session_number = 1 THEN client_id END AS new_user_client_id,
       CASE WHEN session_number > 1 THEN client_id END AS returning_user_client_id,
       CASE WHEN session_number = 1 THEN 'New session' ELSE 'Returning session' END AS session_type,
       CASE WHEN session_number = 1 THEN 1L ELSE 0L END AS new_session,
       CASE WHEN session_number > 1 THEN 1L ELSE 0L END AS returning_session,
       get_custom_channel_grouping(user_source, user_campaign) AS user_custom_channel_grouping,
       get_custom_channel_grouping(session_source, session_campaign) AS session_custom_channel_grouping,
       get_custom_channel_grouping(source, campaign) AS custom_channel_grouping,
       substring_index(user_tld_source, '.', 1) AS user_source_cleaned, substring_index(session_tld_source, '.', 1) AS session_source_cleaned,
       {campaign_parts}
       elapsed_days(latest, user_first_session_timestamp) AS days_from_first_to_last_visit,
       elapsed_days(unix_millis(CAST(as_of AS TIMESTAMP)), user_first_session_timestamp) AS days_from_first_visit,
       elapsed_days(unix_millis(CAST(as_of AS TIMESTAMP)), latest) AS days_from_last_visit,
       {session_end_columns}
       CAST((v.session_end_timestamp - end_start) / 1000D AS BIGINT) AS session_duration_sec,
       CAST(dense_rank() OVER (PARTITION BY session_id ORDER BY page_load_timestamp NULLS FIRST) AS BIGINT) AS page_view_number,
       CAST(rank() OVER (PARTITION BY session_id ORDER BY event_timestamp) AS BIGINT) AS event_number,
       page_unload_timestamp, CAST((page_unload_timestamp - first_event) / 1000D AS BIGINT) AS time_on_page,
       processing_event_timestamp - event_timestamp AS delay_in_millis, (processing_event_timestamp - event_timestamp) / 1000D AS delay_in_sec,
       content_length / 1024D AS content_length_in_kb, timestamp_millis(event_timestamp) AS event_datetime, ecommerce, datalayer
FROM scoped LEFT JOIN clients USING (client_id) LEFT JOIN visits v USING (session_id) LEFT JOIN views USING (session_id, page_id);
