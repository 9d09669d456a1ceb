"""DuckDB reference SQL for the Gold queries, excluding run metadata columns."""

from remitlake.queries.common_sql import (
    BOTH_PRODUCERS,
    FAILED_COUNT,
    FRAUD_COUNT,
    MERGED_SILVER,
    SILVER,
    STORED_COLUMNS,
    count_if,
    mean,
    sum_money,
    percent,
    build_silver_ctes,
)

_METRICS = f"""
daily_gmv AS (
    SELECT merchant_category_name, partition_year, partition_month, count(*) AS total_transactions,
        {sum_money("amount")} AS total_gmv_inr, {mean("amount", 2)} AS avg_transaction_amount, {FRAUD_COUNT} AS fraud_count,
        coalesce({sum_money("CASE WHEN is_fraud THEN amount END")}, 0) AS fraud_amount_inr
    FROM silver GROUP BY 1, 2, 3),
bank_performance AS (
    SELECT sender_bank_code, partition_year, partition_month, count(*) AS total_transactions,
        {sum_money("amount")} AS total_volume_inr, {mean("amount", 2)} AS avg_amount,
        {FAILED_COUNT} AS failed_count, {percent(FAILED_COUNT, "count(*)")} AS failure_rate_pct,
        {FRAUD_COUNT} AS fraud_count, {percent(FRAUD_COUNT, "count(*)")} AS fraud_rate_pct
    FROM silver GROUP BY 1, 2, 3),
fraud_summary AS (
    SELECT city, merchant_category_name, upi_app, count(*) AS fraud_count, {sum_money("amount")} AS total_fraud_amount_inr,
        {mean("amount", 2)} AS avg_fraud_amount, {mean("fraud_score", 4)} AS avg_fraud_score
    FROM silver WHERE is_fraud GROUP BY 1, 2, 3),
upi_market_share AS (
    SELECT upi_app, partition_year, partition_month, count(*) AS total_transactions,
        {sum_money("amount")} AS total_value_inr, {FRAUD_COUNT} AS fraud_count, {mean("fraud_score", 4)} AS avg_fraud_score,
        count(DISTINCT sender_upi_id) AS unique_senders
    FROM silver GROUP BY 1, 2, 3),
amount_distribution AS (
    SELECT amount_bucket, merchant_category_name, partition_month, count(*) AS transaction_count,
        {sum_money("amount")} AS total_amount_inr, {mean("amount", 2)} AS avg_amount, {FRAUD_COUNT} AS fraud_count,
        {mean("fraud_score", 4)} AS avg_fraud_score
    FROM silver GROUP BY 1, 2, 3)"""


def _build_metric_query(metric: str) -> str:
    return (
        f"WITH {SILVER}, {_METRICS} SELECT *, '{metric}' AS metric_type FROM {metric}"
    )


def _build_totals_query(metric: str, count_column: str, amount_column: str) -> str:
    return f"""
    SELECT '{metric}' AS metric_type, count(*) AS row_count, CAST(coalesce(sum({count_column}), 0) AS BIGINT) AS transactions,
        coalesce({sum_money(amount_column)}, 0) AS value_inr
    FROM {metric}"""


DAILY_GMV = _build_metric_query("daily_gmv")
BANK_PERFORMANCE = _build_metric_query("bank_performance")
FRAUD_SUMMARY = _build_metric_query("fraud_summary")
UPI_MARKET_SHARE = _build_metric_query("upi_market_share")
AMOUNT_DISTRIBUTION = _build_metric_query("amount_distribution")

_TABLE_TOTALS = f"""
table_totals AS ({_build_totals_query("daily_gmv", "total_transactions", "total_gmv_inr")}
    UNION ALL {_build_totals_query("bank_performance", "total_transactions", "total_volume_inr")}
    UNION ALL {_build_totals_query("fraud_summary", "fraud_count", "total_fraud_amount_inr")}
    UNION ALL {_build_totals_query("upi_market_share", "total_transactions", "total_value_inr")}
    UNION ALL {_build_totals_query("amount_distribution", "transaction_count", "total_amount_inr")})"""

GOLD_TABLE_TOTALS = (
    f"WITH {SILVER}, {_METRICS}, {_TABLE_TOTALS} SELECT * FROM table_totals"
)

REFRESHED_MARKET_SHARE = (
    f"WITH {MERGED_SILVER}, {_METRICS} SELECT * FROM upi_market_share"
)


def _build_drift_query(metric: str, *keys: str) -> str:
    join_condition = " AND ".join(
        f"stored.{key} IS NOT DISTINCT FROM fresh.{key}" for key in keys
    )
    return f"""(
    WITH stored AS (WITH {SILVER}, {_METRICS} SELECT *, {metric} AS whole FROM {metric}),
        fresh AS (WITH {MERGED_SILVER}, {_METRICS} SELECT *, {metric} AS whole FROM {metric})
    SELECT '{metric}' AS metric_type,
        {count_if("stored.whole IS NOT DISTINCT FROM fresh.whole")} AS current_groups,
        {count_if("stored.whole NOT NULL AND fresh.whole NOT NULL AND stored.whole IS DISTINCT FROM fresh.whole")}
            AS outdated_groups,
        {count_if("stored.whole IS NULL")} AS missing_groups, {count_if("fresh.whole IS NULL")} AS surplus_groups
    FROM stored FULL JOIN fresh ON {join_condition})"""


GOLD_DRIFT = f"""{_build_drift_query("daily_gmv", "merchant_category_name", "partition_year", "partition_month")}
UNION ALL {_build_drift_query("bank_performance", "sender_bank_code", "partition_year", "partition_month")}
UNION ALL {_build_drift_query("fraud_summary", "city", "merchant_category_name", "upi_app")}
UNION ALL {_build_drift_query("upi_market_share", "upi_app", "partition_year", "partition_month")}
UNION ALL {_build_drift_query("amount_distribution", "amount_bucket", "merchant_category_name", "partition_month")}"""

APP_RANKING = f"""
WITH {SILVER}, {_METRICS}
SELECT CAST(row_number() OVER (ORDER BY total_transactions DESC, upi_app, partition_year, partition_month) AS INT)
        AS place,
    upi_app, partition_year, partition_month, total_transactions, total_value_inr, fraud_count
FROM upi_market_share"""

MONTHLY_SCORECARD = f"""
WITH {SILVER}, {_METRICS},
categories AS (
    SELECT partition_year, partition_month, CAST(sum(total_transactions) AS BIGINT) AS transactions,
        {sum_money("total_gmv_inr")} AS gmv_inr, CAST(sum(fraud_count) AS BIGINT) AS fraud_count,
        first(merchant_category_name ORDER BY total_gmv_inr DESC, merchant_category_name)
            FILTER (WHERE merchant_category_name IS NOT NULL) AS top_category
    FROM daily_gmv GROUP BY 1, 2),
apps AS (
    SELECT partition_year, partition_month, first(upi_app ORDER BY total_transactions DESC, upi_app) AS top_app,
        max(total_transactions) AS top_app_transactions
    FROM upi_market_share WHERE upi_app IS NOT NULL GROUP BY 1, 2),
banks AS (
    SELECT partition_year, partition_month, CAST(sum(failed_count) AS BIGINT) AS failed_count,
        first(sender_bank_code ORDER BY bank_performance.failed_count DESC, sender_bank_code) AS most_failing_bank
    FROM bank_performance GROUP BY 1, 2)
SELECT partition_year, partition_month, transactions, gmv_inr, fraud_count, failed_count, top_category, top_app,
    100 * top_app_transactions / transactions AS top_app_share_pct, most_failing_bank
FROM categories JOIN banks USING (partition_year, partition_month)
LEFT JOIN apps USING (partition_year, partition_month)"""

LAKE_CATALOG = f"""
WITH {SILVER}, {_METRICS}, {_TABLE_TOTALS}
SELECT 'bronze' AS layer, 'bronze' AS table_name, 'json' AS data_format, 'year,month,day' AS partition_keys,
    count(DISTINCT folder_date) AS partition_count, count(*) AS row_count
FROM bronze
UNION ALL
SELECT 'silver', 'silver', 'parquet', 'partition_year,partition_month,partition_bank',
    count(DISTINCT (partition_year, partition_month, partition_bank)), count(*)
FROM silver
UNION ALL
SELECT 'gold', 'metric_' || metric_type, 'parquet', '', 0, row_count FROM table_totals"""

BANK_PERFORMANCE_FROM_SOURCES = f"""
WITH {BOTH_PRODUCERS}, {build_silver_ctes("(SELECT *, producer AS origin FROM both_producers)")}, {_METRICS}
SELECT * FROM bank_performance"""

SOURCE_DISPOSITIONS = f"""
WITH {BOTH_PRODUCERS},
landed AS (
    SELECT 'live' AS producer, delivery_id AS source_id, {STORED_COLUMNS}, processing_date AS folder_date
    FROM last_of_day WHERE route = 'clean'
    UNION ALL BY NAME
    SELECT *, original_index AS source_id FROM both_producers WHERE producer = 'history'),
{build_silver_ctes("(SELECT *, producer AS origin FROM landed)")},
sources AS (
    SELECT 'live' AS producer, delivery_id AS source_id, transaction_id,
        CASE route WHEN 'fraud' THEN 'fraud_alert' WHEN 'clean' THEN 'replaced' ELSE 'quarantined' END AS unlanded
    FROM routed
    UNION ALL
    SELECT 'history', original_index, transaction_id, 'quarantined' FROM card_history)
SELECT producer, source_id, sources.transaction_id,
    CASE WHEN rank IS NULL THEN unlanded WHEN sources.transaction_id IS NULL THEN 'missing_id'
        WHEN rank > 1 THEN 'duplicate' WHEN NOT passes THEN 'rejected' ELSE 'silver' END AS fate,
    folder_date, coalesce(sources.transaction_id IN (SELECT transaction_id FROM silver), false) AS id_in_silver
FROM sources LEFT JOIN ranked USING (producer, source_id)"""
