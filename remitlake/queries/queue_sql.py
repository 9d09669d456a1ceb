"""DuckDB reference SQL defining the expected results of the payment queue queries."""

from remitlake.queries.common_sql import (
    BODIES,
    BOTH_PRODUCERS,
    FAILED_COUNT,
    FRAUD_COUNT,
    ROUTED,
    VALIDATED,
    TYPED_BRONZE,
    parse_amount,
    count_if,
    event_time,
    sum_money,
    percent,
    velocity_count,
)

DELIVERY_ROUTES = f"""
WITH {ROUTED}
SELECT delivery_id, transaction_id, route, reason, velocity_count, processing_date FROM routed"""

# The next two queries omit `payload` because its exact serialization is unspecified.
LIVE_BRONZE_RECORDS = f"""
WITH {ROUTED}
SELECT strftime(processing_date, 'year=%Y/month=%m/day=%d') AS folder, transaction_id, txn_timestamp,
    sender_bank_code, sender_upi_id, value AS amount, status
FROM last_of_day WHERE route = 'clean'"""

FRAUD_RECORDS = f"""
WITH {ROUTED}
SELECT processing_date AS alert_date, transaction_id, reason, sender_upi_id, merchant_upi_id, sender_bank_code,
    value AS amount
FROM last_of_day WHERE route = 'fraud'"""

BRONZE_OF_BOTH_PRODUCERS = f"""
WITH {BOTH_PRODUCERS}
SELECT * REPLACE ({parse_amount("amount")} AS amount) FROM both_producers"""

FIRST_DELIVERIES = f"""
WITH {VALIDATED}
SELECT transaction_id, delivery_id, received_at, event_ts, sender_upi_id, sender_bank_code, value AS amount
FROM payments"""

EVENT_TIME_VELOCITY = f"""
WITH {VALIDATED},
timed AS (
    SELECT transaction_id, sender_upi_id, event_ts,
        CASE WHEN event_ts IS NULL THEN 'untimed' WHEN event_ts < received_at - INTERVAL 600 SECONDS THEN 'late'
            WHEN event_ts > received_at + INTERVAL 600 SECONDS THEN 'early' ELSE 'on_time' END AS timing
    FROM payments)
SELECT *, coalesce(velocity_count >= 5, false) AS is_velocity FROM (
    SELECT *, {velocity_count("event_ts", "transaction_id")} AS velocity_count FROM timed WHERE timing = 'on_time'
    UNION ALL
    SELECT *, NULL FROM timed WHERE timing <> 'on_time')"""

LIVE_APP_SHARE = f"""
WITH {VALIDATED}
SELECT upi_app, CAST(year(event_ts) AS INT) AS partition_year, CAST(month(event_ts) AS INT) AS partition_month,
    count(*) AS total_transactions, {sum_money("value")} AS total_value_inr, {FRAUD_COUNT} AS fraud_count,
    count(DISTINCT sender_upi_id) AS unique_senders
FROM payments GROUP BY 1, 2, 3"""

HOURLY_BANK_FAILURES = f"""
WITH {VALIDATED}
SELECT sender_bank_code, date_trunc('hour', received_at) AS hour_start, count(*) AS payments,
    {FAILED_COUNT} AS failed_count,
    {percent(FAILED_COUNT, "count(*)")} AS failure_rate_pct,
    coalesce(sum(value) FILTER (WHERE status = 'failed'), 0) AS failed_amount_inr
FROM payments GROUP BY 1, 2"""

BANK_OUTAGES = f"""
WITH hourly AS ({HOURLY_BANK_FAILURES}),
usual AS (
    SELECT sender_bank_code, sum(failed_count) / sum(payments) AS p,
        {percent("sum(failed_count)", "sum(payments)")} AS usual_rate_pct
    FROM hourly GROUP BY 1),
bad_hours AS (
    SELECT *, hour_start - to_hours(row_number() OVER (PARTITION BY sender_bank_code ORDER BY hour_start)) AS run
    FROM (SELECT *, failed_count / payments AS q FROM hourly JOIN usual USING (sender_bank_code))
    WHERE payments * CASE WHEN q <= p THEN 0 WHEN q = 1 THEN -ln(p)
        ELSE q * ln(q / p) + (1 - q) * ln((1 - q) / (1 - p)) END > ln(1000))
SELECT sender_bank_code, min(hour_start) AS started_at, max(hour_start) + INTERVAL 1 HOUR AS ended_at,
    CAST(sum(payments) AS BIGINT) AS payments, CAST(sum(failed_count) AS BIGINT) AS failed_count,
    {percent("sum(failed_count)", "sum(payments)")} AS failure_rate_pct,
    any_value(usual_rate_pct) AS usual_rate_pct, sum(failed_amount_inr) AS failed_amount_inr
FROM bad_hours GROUP BY sender_bank_code, run"""

HOURLY_REJECTIONS = f"""
WITH {VALIDATED}
SELECT date_trunc('hour', received_at) AS hour_start,
    CASE WHEN rejection LIKE 'Missing field%' THEN rejection ELSE split_part(rejection, ':', 1) END AS broken_rule,
    count(*) AS deliveries, {count_if("receive_count = 1")} AS first_attempts, min(delivery_id) AS example_delivery_id
FROM validated WHERE outcome <> 'valid' GROUP BY 1, 2"""

DELIVERY_OUTCOMES = f"WITH {VALIDATED} SELECT delivery_id, transaction_id, outcome, rejection AS reason FROM validated"

ALERT_MESSAGES = f"""
WITH {ROUTED}
SELECT delivery_id, transaction_id, 'FRAUD ALERT Rs ' || amount || ' ' || sender_bank_code AS subject,
    concat_ws(chr(10), 'FRAUD ALERT', 'Transaction: ' || transaction_id, 'Amount: Rs ' || amount,
        'Sender: ' || sender_upi_id, 'Bank: ' || sender_bank_code, 'Reason: ' || reason) AS message
FROM routed WHERE route = 'fraud'"""

BATCH_DIGESTS = f"""
WITH {ROUTED}
SELECT batch_id, count(*) AS fraud_count, {sum_money("value")} AS value_at_risk_inr,
    list(transaction_id ORDER BY received_at, delivery_id) AS transaction_ids,
    list(value ORDER BY received_at, delivery_id) AS amounts,
    list(sender_bank_code ORDER BY received_at, delivery_id) AS banks,
    list(merchant_category_name ORDER BY received_at, delivery_id) AS categories
FROM routed WHERE route = 'fraud' GROUP BY 1"""

BATCH_COUNTERS = f"""
WITH {ROUTED}
SELECT batch_id, {count_if("route <> 'error'")} AS processed, {count_if("route = 'clean'")} AS valid,
    {count_if("route = 'fraud'")} AS fraud, {count_if("route = 'invalid'")} AS invalid,
    {count_if("route = 'error'")} AS errors, min(received_at) AS started_at, max(received_at) AS ended_at
FROM routed GROUP BY 1"""

DEAD_LETTERS = f"""
WITH {BODIES},
attempts AS (
    SELECT *, count(*) OVER message AS deliveries, min(received_at) OVER message AS first_received_at
    FROM bodies WINDOW message AS (PARTITION BY message_id))
SELECT message_id, received_at AS dead_at, body, deliveries, first_received_at
FROM attempts WHERE is_corrupt AND receive_count >= 3
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY received_at, delivery_id) = 1"""

RECONCILIATION = f"""
WITH {VALIDATED}, {TYPED_BRONZE},
stored AS (
    SELECT transaction_id, any_value(payments.value) AS queue_amount, count(valued.folder_date) AS bronze_records,
        bool_or(valued.sender_bank_code = payments.sender_bank_code AND valued.value = payments.value) AS has_landed
    FROM payments LEFT JOIN valued USING (transaction_id) GROUP BY 1)
SELECT transaction_id, queue_amount, deliveries, bronze_records,
    CASE WHEN bronze_records = 0 THEN 'missing' WHEN has_landed THEN 'landed' ELSE 'conflict' END AS finding
FROM stored JOIN (SELECT transaction_id, count(*) AS deliveries FROM valid GROUP BY 1) USING (transaction_id)"""

LAG_BY_HOUR = f"""
WITH {BODIES},
timed AS (
    SELECT *, {event_time("txn_timestamp")} AS event_ts, (epoch_us(received_at) - epoch_us(sent_at)) / 1e6 AS wait
    FROM bodies)
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS deliveries,
    {count_if("receive_count > 1")} AS redeliveries, avg(wait) AS mean_wait_s, max(wait) AS max_wait_s,
    {count_if("event_ts < received_at - INTERVAL 600 SECONDS")} AS late_deliveries,
    count(*) - count(event_ts) AS untimed_deliveries
FROM timed GROUP BY 1"""

PREVIEW = f"""
WITH {VALIDATED}
SELECT CAST(row_number() OVER (ORDER BY received_at, delivery_id) AS INT) AS place, delivery_id,
    left(transaction_id, 8) AS short_id, sender_bank_code, value AS amount, merchant_category_name, status,
    coalesce(is_fraud, false) AS is_fraud
FROM valid QUALIFY place <= 3"""

LIVE_DEAD_LETTERS = f"""
WITH {BODIES}
SELECT message_id, delivery_id, batch_id, receive_count, received_at AS dead_at,
    CAST(received_at AS DATE) AS folder_date, body, CAST(1 AS BIGINT) AS notices
FROM bodies WHERE is_corrupt AND receive_count >= 3
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY received_at, delivery_id) = 1"""
