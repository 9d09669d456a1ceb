"""DuckDB reference SQL for the Bronze queries."""

from remitlake.queries.common_sql import (
    CARD_PAYMENTS,
    FILE_LINES,
    FRAUD_COUNT,
    SILVER,
    STORED_COLUMNS,
    TYPED_BRONZE,
    parse_amount,
    count_if,
    sum_money,
    percent,
)

HISTORY_BULK_LOAD = f"WITH {CARD_PAYMENTS} SELECT * FROM card_payments"

HISTORY_LOAD_AUDIT = f"""
WITH {CARD_PAYMENTS},
chunks AS (
    SELECT chunk, min(original_index) AS first_index, max(original_index) AS last_index, folder_date,
        count(*) AS records, {FRAUD_COUNT} AS fraud_count
    FROM card_payments GROUP BY ALL)
SELECT *,
    {percent("sum(records) OVER (ORDER BY chunk)", "sum(records) OVER ()", 1)} AS progress_pct,
    {percent("sum(fraud_count) OVER ()", "sum(records) OVER ()")} AS load_fraud_pct
FROM chunks"""

BRONZE_FILE_SCAN = f"""
WITH {FILE_LINES}
SELECT object_path, folder_date, is_corrupt, CASE WHEN is_corrupt THEN line END AS corrupt_line, {STORED_COLUMNS}
FROM (SELECT * REPLACE ({parse_amount("amount")} AS amount) FROM lines)"""

BRONZE_SCHEMA_CRAWL = f"""
WITH {FILE_LINES},
sound AS (SELECT object_path, written_at, doc FROM lines WHERE NOT is_corrupt)
SELECT member.key AS field_name,
    CASE member.type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
        WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS json_type,
    count(*) AS records, count(DISTINCT object_path) AS files, min(written_at) AS first_seen,
    count(*) / (SELECT count(*) FROM sound) AS record_share
FROM sound, json_each(doc) AS member GROUP BY 1, 2"""

# Excludes `output_files`, since that count depends on file sizes.
COMPACTION_COUNTS = f"""
WITH {FILE_LINES}
SELECT files.folder_date, count(DISTINCT object_path) AS input_files,
    {count_if("NOT is_corrupt")} AS records, {count_if("is_corrupt")} AS corrupt_lines
FROM files LEFT JOIN lines USING (object_path) GROUP BY 1"""

BRONZE_DUPLICATE_AUDIT = f"""
WITH {SILVER}
SELECT transaction_id, count(*) AS copies, count(DISTINCT ({STORED_COLUMNS})) AS versions,
    min(folder_date) AS first_folder, max(folder_date) AS last_folder, count(DISTINCT value) > 1 AS amount_conflict,
    bool_or(rank = 1 AND passes) AS in_silver, bool_or(passes) AND NOT in_silver AS good_copy_lost
FROM ranked WHERE transaction_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1"""

BRONZE_QUALITY_CHECKS = f"""
WITH {TYPED_BRONZE},
counts AS (
    SELECT count(*) AS records,
        records - count(transaction_id) AS null_transaction_id,
        records - count(txn_timestamp) AS null_txn_timestamp,
        records - count(sender_bank_code) AS null_sender_bank_code,
        records - count(sender_upi_id) AS null_sender_upi_id,
        records - count(merchant_upi_id) AS null_merchant_upi_id,
        records - count(merchant_category_code) AS null_merchant_category_code,
        records - count(amount) AS null_amount,
        records - count(currency) AS null_currency,
        records - count(upi_app) AS null_upi_app,
        records - count(status) AS null_status,
        count(amount) - count(value) AS amount_not_numeric,
        {count_if("value <= 0 OR value > 200000")} AS amount_out_of_range,
        count(txn_timestamp) - count(event_ts) AS time_unreadable,
        count(sender_bank_code) - {count_if("sender_bank_code IN (SELECT bank_code FROM dim_bank)")} AS unknown_bank,
        count(merchant_category_code)
            - {count_if("merchant_category_code IN (SELECT mcc_code FROM dim_merchant)")} AS unknown_category,
        {count_if("currency <> 'INR'")} AS foreign_currency,
        count(transaction_id) - count(DISTINCT transaction_id) AS duplicate_id
    FROM valued)
SELECT check_name, failed, records, failed / nullif(records, 0) AS failed_share
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (records)) INTO NAME check_name VALUE failed)"""

BRONZE_LANDING_DELAY = f"""
WITH {TYPED_BRONZE},
delays AS (SELECT data_source, CAST(folder_date - CAST(event_ts AS DATE) AS INT) AS delay_days FROM valued),
shares AS (
    SELECT *, cume_dist() OVER (PARTITION BY data_source, delay_days IS NULL ORDER BY delay_days) AS share FROM delays)
SELECT data_source, delay_days, count(*) AS records,
    CASE WHEN delay_days IS NOT NULL THEN max(share) END AS cumulative_share
FROM shares GROUP BY 1, 2"""

UNKNOWN_BANK_CODES = f"""
WITH {TYPED_BRONZE}
SELECT sender_bank_code, count(*) AS records, count(DISTINCT transaction_id) AS transactions,
    count(DISTINCT sender_upi_id) AS senders, min(folder_date) AS first_folder, max(folder_date) AS last_folder,
    {sum_money("value")} AS total_amount_inr
FROM valued WHERE sender_bank_code IS NOT NULL AND sender_bank_code NOT IN (SELECT bank_code FROM dim_bank)
GROUP BY 1"""

PLATFORM_TOTALS = f"""
WITH {TYPED_BRONZE}
SELECT count(*) AS total_records, {FRAUD_COUNT} AS fraud, {sum_money("value")} AS total_gmv FROM valued"""

FRAUD_RATE_BY_BANK = f"""
SELECT sender_bank_code, count(*) AS total_records, {FRAUD_COUNT} AS fraud_count,
    {percent(FRAUD_COUNT, "count(*)")} AS fraud_rate_pct
FROM bronze_payments GROUP BY 1"""

TOP_CATEGORIES_BY_GMV = f"""
WITH {TYPED_BRONZE},
totals AS (SELECT merchant_category_name, count(*) AS total_records, {sum_money("value")} AS total_gmv
    FROM valued GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY total_gmv DESC NULLS LAST, merchant_category_name) AS INT) AS place, *
FROM totals QUALIFY place <= 10"""

APP_MARKET_SHARE = f"""
WITH {TYPED_BRONZE}
SELECT upi_app, count(*) AS total_records, {sum_money("value")} AS total_value_inr,
    100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM valued GROUP BY 1"""

CITY_VOLUME = f"""
WITH {TYPED_BRONZE}
SELECT city, count(*) AS total_records, {sum_money("value")} AS total_value_inr FROM valued GROUP BY 1"""

MONTHLY_TREND = f"""
WITH {TYPED_BRONZE},
months AS (
    SELECT CAST(year(event_ts) AS INT) AS txn_year, CAST(month(event_ts) AS INT) AS txn_month,
        count(*) AS total_records, {FRAUD_COUNT} AS fraud_count, {sum_money("value")} AS total_gmv
    FROM valued GROUP BY 1, 2)
SELECT this.*, 100 * (this.total_records - prior.total_records) / prior.total_records AS growth_pct
FROM months AS this LEFT JOIN months AS prior
    ON 12 * prior.txn_year + prior.txn_month + 1 = 12 * this.txn_year + this.txn_month"""
