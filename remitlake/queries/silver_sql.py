"""DuckDB reference SQL defining the expected results of the Silver queries, excluding run metadata columns."""

from remitlake.queries.common_sql import (
    FAILED_COUNT,
    FILE_LINES,
    FRAUD_COUNT,
    MERGED_SILVER,
    SILVER,
    count_if,
    build_silver_ctes,
)

_CORE_COLUMNS = """transaction_id, event_ts, sender_bank_code, sender_upi_id, merchant_upi_id, amount, status, is_fraud,
    amount_bucket, data_quality_flag, partition_year, partition_month, partition_bank"""

SILVER_ROWS = f"WITH {SILVER} SELECT * EXCLUDE (origin) FROM silver"

SILVER_RUN_METRICS = f"""
WITH {SILVER}
SELECT count(*) AS records_read, count(*) - count(transaction_id) AS missing_id,
    count(transaction_id) - count(DISTINCT transaction_id) AS duplicates_removed,
    count(DISTINCT transaction_id) - (SELECT count(*) FROM silver) AS rejected,
    (SELECT count(*) FROM silver) AS silver_rows, (SELECT {FRAUD_COUNT} FROM silver) AS fraud_rows,
    (SELECT count(*) - count(event_ts) FROM silver) AS undated_rows
FROM bronze"""

SILVER_REJECTS = f"""
WITH {SILVER}
SELECT transaction_id, txn_timestamp, sender_bank_code, amount, folder_date,
    CASE WHEN transaction_id IS NULL THEN 'missing_id' WHEN rank > 1 THEN 'duplicate'
        WHEN amount IS NULL THEN 'missing_amount' WHEN value IS NULL THEN 'amount_not_numeric'
        WHEN value <= 0 THEN 'amount_not_positive' WHEN value > 200000 THEN 'amount_over_limit'
        WHEN sender_bank_code IS NULL THEN 'missing_bank' ELSE 'missing_timestamp' END AS reason
FROM ranked WHERE NOT (rank = 1 AND passes)"""

SILVER_STRICT = f"""
WITH {SILVER}
SELECT {_CORE_COLUMNS} FROM silver
WHERE sender_bank_code IN (SELECT bank_code FROM dim_bank) AND currency = 'INR' AND event_ts IS NOT NULL"""

SILVER_ENRICHED = f"""
WITH {SILVER}
SELECT transaction_id, transaction_date, amount, sender_bank_code, bank_name, upi_handle,
    bank_code IS NOT NULL AS bank_known, merchant_category_code, category_name,
    dim_merchant.merchant_tier AS category_tier, mcc_code IS NOT NULL AS category_known
FROM silver LEFT JOIN dim_bank ON sender_bank_code = bank_code
LEFT JOIN dim_merchant ON merchant_category_code = mcc_code"""

SILVER_INCREMENTAL_MERGE = (
    f"WITH {MERGED_SILVER} SELECT {_CORE_COLUMNS}, origin FROM silver"
)

STREAM_SILVER_UPSERT = f"WITH {FILE_LINES}, {build_silver_ctes('arrived')} SELECT {_CORE_COLUMNS} FROM silver"

STREAMED_PARTITION_ROWS = f"""
WITH {FILE_LINES}, {build_silver_ctes("arrived")}
SELECT partition_year, partition_month, partition_bank, count(*) AS row_count
FROM silver GROUP BY 1, 2, 3"""

SILVER_MONTH_REPORT = f"""
WITH {SILVER}
SELECT sender_bank_code, transaction_date, count(*) AS transactions, {count_if("status = 'success'")} AS success_count,
    {FAILED_COUNT} AS failed_count, coalesce(sum(amount) FILTER (WHERE status = 'success'), 0) AS success_amount_inr,
    {count_if("is_high_value")} AS high_value_count
FROM silver WHERE partition_year = 2024 AND partition_month = 12 GROUP BY 1, 2"""

DIMENSION_MISMATCHES = f"""
WITH {SILVER},
compared AS (
    SELECT 'sender_bank_name' AS attribute, bank_code AS code, sender_bank_name AS recorded_value,
        bank_name AS reference_value, transaction_date
    FROM silver JOIN dim_bank ON sender_bank_code = bank_code
    UNION ALL
    SELECT 'merchant_category_name', mcc_code, merchant_category_name, category_name, transaction_date
    FROM silver JOIN dim_merchant ON merchant_category_code = mcc_code
    UNION ALL
    SELECT 'merchant_tier', mcc_code, silver.merchant_tier, dim_merchant.merchant_tier, transaction_date
    FROM silver JOIN dim_merchant ON merchant_category_code = mcc_code)
SELECT attribute, code, recorded_value, reference_value, count(*) AS transactions, max(transaction_date) AS last_seen
FROM compared WHERE recorded_value <> reference_value GROUP BY ALL"""

# Excludes the hashed surrogate keys for banks and merchants.
STAR_FACTS = f"""
WITH {SILVER}
SELECT transaction_id, coalesce(CAST(strftime(transaction_date, '%Y%m%d') AS INT), 0) AS date_key,
    transaction_date AS calendar_date, CAST(quarter(transaction_date) AS INT) AS quarter,
    dayname(transaction_date) AS weekday, isodow(transaction_date) > 5 AS is_weekend,
    sender_bank_code AS bank_code, bank_name, dim_bank.bank_code IS NULL AS bank_is_inferred,
    merchant_category_code AS mcc_code, category_name, dim_merchant.merchant_tier,
    dim_merchant.mcc_code IS NULL AS merchant_is_inferred, status, amount, is_fraud
FROM silver LEFT JOIN dim_bank ON sender_bank_code = dim_bank.bank_code
    LEFT JOIN dim_merchant ON merchant_category_code = dim_merchant.mcc_code"""

CATEGORY_GMV_BY_DAY = f"""
WITH {SILVER}
SELECT merchant_category_name, transaction_date, count(*) AS transactions, sum(amount) AS gmv_inr,
    coalesce(sum(amount) FILTER (WHERE is_fraud), 0) AS fraud_amount_inr,
    sum(sum(amount)) OVER (PARTITION BY merchant_category_name ORDER BY transaction_date
        RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS gmv_7d_inr
FROM silver WHERE transaction_date IS NOT NULL GROUP BY 1, 2"""

FAILURE_REASONS_BY_BANK = f"""
WITH {SILVER}
SELECT sender_bank_code, failure_reason, count(*) AS failed_count, sum(amount) AS failed_amount_inr,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY sender_bank_code) AS share_pct
FROM silver WHERE status = 'failed' GROUP BY 1, 2"""

HOURLY_TRAFFIC = f"""
WITH {SILVER}
SELECT transaction_hour, device_type, count(*) AS transactions, sum(amount) AS total_amount_inr,
    {FAILED_COUNT} AS failed_count, {FRAUD_COUNT} AS fraud_count,
    {count_if("NOT contains(txn_timestamp, 'T')")} AS assumed_hour_count
FROM silver GROUP BY 1, 2"""

SILVER_DRIFT = f"""
WITH stored AS (WITH {SILVER} SELECT partition_year, partition_month, 'stored' AS origin FROM silver),
expected AS (WITH {MERGED_SILVER} SELECT partition_year, partition_month, origin FROM silver)
SELECT partition_year, partition_month, {count_if("origin = 'stored'")} AS stored_rows,
    {count_if("origin <> 'stored'")} AS expected_rows,
    stored_rows = expected_rows AND NOT bool_or(origin = 'merged') AS is_current
FROM (FROM stored UNION ALL FROM expected) GROUP BY 1, 2"""

BANK_VERSION_TOTALS = f"""
WITH {SILVER},
banks AS (
    SELECT bank_code, old, new, old.bank_code NOT NULL AS was_listed, new.bank_code NOT NULL AS is_listed,
        is_listed AND (old.bank_name IS DISTINCT FROM new.bank_name OR old.upi_handle IS DISTINCT FROM new.upi_handle)
            AS has_changed
    FROM dim_bank AS old FULL JOIN dim_bank_next AS new USING (bank_code)),
versions AS (
    SELECT bank_code, 1 AS version, old.bank_name, old.upi_handle, CAST(NULL AS DATE) AS valid_from,
        CASE WHEN has_changed THEN new.effective_date END AS valid_to, is_listed
    FROM banks WHERE was_listed
    UNION ALL
    SELECT bank_code, if(was_listed, 2, 1), new.bank_name, new.upi_handle, new.effective_date, NULL, true
    FROM banks WHERE has_changed OR NOT was_listed)
SELECT versions.*, count(transaction_id) AS transactions, coalesce(sum(amount), 0) AS total_amount_inr
FROM versions LEFT JOIN silver ON sender_bank_code = bank_code
    AND transaction_date >= coalesce(valid_from, DATE '-infinity')
    AND transaction_date < coalesce(valid_to, DATE 'infinity')
GROUP BY ALL"""
