"""DuckDB reference SQL defining the expected results of the exact fraud analyses."""

from remitlake.queries.common_sql import (
    CARD_PAYMENTS,
    FAILED_COUNT,
    FRAUD_REASON,
    FRAUD_COUNT,
    ROUTED,
    SILVER,
    count_if,
    sum_money,
    velocity_count,
)

_VELOCITIES = f"""{SILVER},
timed AS (SELECT * FROM silver WHERE sender_upi_id IS NOT NULL AND event_ts IS NOT NULL),
velocities AS (SELECT *, {velocity_count("event_ts", "transaction_id")} AS velocity_count FROM timed)"""

VELOCITY_BACKFILL = f"""
WITH {_VELOCITIES}
SELECT transaction_id, sender_upi_id, event_ts, velocity_count, velocity_count >= 5 AS is_velocity,
    {FRAUD_REASON} AS fraud_reason
FROM velocities"""

VELOCITY_BURSTS = f"""
WITH {_VELOCITIES},
flagged AS (
    SELECT *,
        event_ts >= lag(event_ts) OVER (PARTITION BY sender_upi_id ORDER BY event_ts) + INTERVAL 300 SECONDS AS starts
    FROM velocities WHERE velocity_count >= 5),
numbered AS (SELECT *, {count_if("starts")} OVER (PARTITION BY sender_upi_id ORDER BY event_ts) AS burst FROM flagged)
SELECT sender_upi_id, min(event_ts) AS started_at, max(event_ts) AS ended_at, count(*) AS flagged_payments,
    max(velocity_count) AS peak_count, sum(amount) AS amount_inr, count(DISTINCT merchant_upi_id) AS merchants,
    {FRAUD_COUNT} AS labelled_frauds
FROM numbered GROUP BY sender_upi_id, burst"""

_BACKTEST_TRIALS = " UNION ALL ".join(
    f"""
    SELECT {seconds} AS window_s, {threshold} AS threshold, {count_if(f"seen >= {threshold}")} AS flagged,
        {count_if(f"seen >= {threshold} AND is_fraud")} AS true_positives, {FRAUD_COUNT} AS frauds
    FROM (SELECT is_fraud, {velocity_count("event_ts", "transaction_id", seconds)} AS seen FROM timed)"""
    for seconds in (60, 300, 900, 3600)
    for threshold in (3, 5, 8)
)

VELOCITY_RULE_BACKTEST = f"""
WITH {_VELOCITIES}
SELECT window_s, threshold, flagged, true_positives, frauds - true_positives AS missed,
    true_positives / nullif(flagged, 0) AS precision_rate, true_positives / nullif(frauds, 0) AS recall_rate
FROM ({_BACKTEST_TRIALS})"""

SENDER_RISK_PROFILE = f"""
WITH {_VELOCITIES}
SELECT sender_upi_id, count(*) AS transactions, sum(amount) AS total_amount_inr, max(amount) AS max_amount,
    count(DISTINCT merchant_upi_id) AS merchants, count(DISTINCT city) AS cities, {FAILED_COUNT} AS failed_count,
    {FRAUD_COUNT} AS fraud_count, {count_if("is_high_value")} AS high_value_count, min(event_ts) AS first_seen,
    max(event_ts) AS last_seen, {count_if("velocity_count >= 5")} AS velocity_flags,
    max(velocity_count) AS peak_velocity
FROM silver LEFT JOIN (SELECT transaction_id, velocity_count FROM velocities) USING (transaction_id)
WHERE sender_upi_id IS NOT NULL GROUP BY 1"""

FRAUD_ALL_SOURCES = f"""
WITH {SILVER}, {ROUTED},
alerted AS (
    SELECT * FROM last_of_day WHERE route = 'fraud'
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY processing_date) = 1),
labelled AS (SELECT * FROM silver WHERE is_fraud)
SELECT coalesce(labelled.sender_bank_code, alerted.sender_bank_code) AS sender_bank_code, count(*) AS fraud_cases,
    {count_if("alerted.value IS NULL")} AS silver_only, {count_if("labelled.amount IS NULL")} AS alerts_only,
    count(alerted.value + labelled.amount) AS in_both,
    sum(coalesce(labelled.amount, alerted.value)) AS value_at_risk_inr
FROM labelled FULL JOIN alerted USING (transaction_id) GROUP BY 1"""

RISK_FLAG_OUTCOMES = f"""
WITH {SILVER}
SELECT data_quality_flag, fraud_score IS NOT NULL AS has_score, is_high_value, count(*) AS transactions,
    {FRAUD_COUNT} AS fraud_count, coalesce(sum(amount) FILTER (WHERE is_fraud), 0) AS fraud_amount_inr,
    100 * fraud_count / transactions AS fraud_rate_pct,
    100 * fraud_count / nullif((SELECT {FRAUD_COUNT} FROM silver), 0) AS share_of_fraud_pct
FROM silver GROUP BY 1, 2, 3"""

TOP_FRAUD_MERCHANTS = f"""
WITH {SILVER},
merchants AS (
    SELECT merchant_category_code, merchant_upi_id, count(*) AS transactions, {FRAUD_COUNT} AS fraud_count,
        count(DISTINCT sender_upi_id) FILTER (WHERE is_fraud) AS fraud_senders,
        {sum_money("CASE WHEN is_fraud THEN amount END")} AS fraud_amount_inr
    FROM silver WHERE merchant_upi_id IS NOT NULL GROUP BY 1, 2 HAVING fraud_count > 0)
SELECT merchant_category_code,
    CAST(row_number() OVER (
        PARTITION BY merchant_category_code ORDER BY fraud_amount_inr DESC, merchant_upi_id) AS INT) AS place,
    * EXCLUDE (merchant_category_code)
FROM merchants QUALIFY place <= 5"""

FRAUD_SCORE_CURVE = f"""
WITH {CARD_PAYMENTS}
SELECT DISTINCT fraud_score AS threshold, count(*) OVER above AS flagged, {FRAUD_COUNT} OVER above AS true_positives,
    flagged - true_positives AS false_positives, true_positives / flagged AS precision_rate,
    true_positives / nullif({FRAUD_COUNT} OVER (), 0) AS recall_rate,
    false_positives / nullif({count_if("NOT is_fraud")} OVER (), 0) AS false_alarm_rate
FROM card_payments WINDOW above AS (ORDER BY fraud_score DESC)"""

CARD_COMPONENT_SIGNAL = " UNION ALL ".join(f"""
    SELECT 'v{component}' AS component, {FRAUD_COUNT} AS fraud_rows, {count_if("NOT is_fraud")} AS honest_rows,
        avg(cell) FILTER (WHERE is_fraud) AS fraud_mean, avg(cell) FILTER (WHERE NOT is_fraud) AS honest_mean,
        CASE WHEN count(DISTINCT cell) > 1 AND count(DISTINCT is_fraud) > 1
            THEN corr(cell, CAST(is_fraud AS INT)) END AS correlation
    FROM (SELECT v{component} AS cell, class_label = 1 AS is_fraud FROM card_history)
    WHERE isfinite(cell) AND is_fraud IS NOT NULL""" for component in range(1, 29))

_LINKS = f"""{SILVER},
linked AS (SELECT * FROM silver WHERE sender_upi_id IS NOT NULL AND merchant_upi_id IS NOT NULL)"""


def _build_edges_cte(table: str) -> str:
    return f"""
edges AS (
    SELECT 'sender' AS side, sender_upi_id AS upi_id, 'merchant' AS other_side, merchant_upi_id AS other FROM {table}
    UNION
    SELECT 'merchant', merchant_upi_id, 'sender', sender_upi_id FROM {table})"""


FRAUD_RINGS = f"""
WITH RECURSIVE {_LINKS},
frauds AS (SELECT * FROM linked WHERE is_fraud), {_build_edges_cte("frauds")},
members(side, upi_id, ring_id) USING KEY (side, upi_id) AS (
    SELECT DISTINCT side, upi_id, upi_id FROM edges WHERE side = 'sender'
    UNION ALL
    SELECT other_side, other, min(members.ring_id)
    FROM members JOIN edges USING (side, upi_id)
        LEFT JOIN recurring.members AS known ON known.side = other_side AND known.upi_id = other
    WHERE known.ring_id IS NULL OR members.ring_id < known.ring_id GROUP BY 1, 2),
accounts AS (
    SELECT ring_id, {count_if("side = 'sender'")} AS ring_senders, {count_if("side = 'merchant'")} AS ring_merchants
    FROM members GROUP BY 1),
paid AS (
    SELECT ring_id, count(*) AS ring_payments, sum(amount) AS ring_amount_inr
    FROM frauds JOIN members ON side = 'sender' AND upi_id = sender_upi_id GROUP BY 1)
SELECT * FROM members JOIN accounts USING (ring_id) JOIN paid USING (ring_id)"""

_PAGERANK_ITERATIONS = ",".join(
    f"""
round_{iteration} AS (
    SELECT accounts.*, 0.15 * accounts.base + 0.85 * sum(neighbour.risk / neighbour.links) AS risk
    FROM accounts JOIN edges USING (side, upi_id)
        JOIN round_{iteration - 1} AS neighbour ON neighbour.side = other_side AND neighbour.upi_id = other
    GROUP BY accounts.side, accounts.upi_id, accounts.links, accounts.is_source, accounts.base)"""
    for iteration in range(1, 11)
)

FRAUD_RISK_PROPAGATION = f"""
WITH {_LINKS}, {_build_edges_cte("linked")},
marked AS (
    SELECT side, upi_id, count(*) AS links,
        side = 'sender' AND upi_id IN (SELECT sender_upi_id FROM linked WHERE is_fraud) AS is_source
    FROM edges GROUP BY 1, 2),
accounts AS (SELECT *, CASE WHEN is_source THEN 1 / {count_if("is_source")} OVER () ELSE 0 END AS base FROM marked),
round_0 AS (SELECT *, base AS risk FROM accounts), {_PAGERANK_ITERATIONS}
SELECT side, upi_id, links, is_source, risk FROM round_10"""
