"""Shared SQL expressions and CTEs for the DuckDB reference queries.

These are deliberately simple, independent of the Spark code, and reference the extracts as views.
For duplicate JSON keys, DuckDB keeps the first value while the lake keeps the last, so the queries
are only valid for JSON without duplicate keys.
"""


def event_time(expr: str) -> str:
    """Return SQL that parses an ISO date or timestamp string, yielding NULL if invalid."""
    pattern = r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND {expr} >= '0001' THEN TRY_CAST({expr} AS TIMESTAMP) END"


def finite_or_null(expr: str) -> str:
    """Return SQL that replaces NaN and infinite values with NULL."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def parse_amount(expr: str) -> str:
    """Return SQL that parses an amount string as a finite double, yielding NULL if invalid."""
    pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN {finite_or_null(f'TRY_CAST(trim({expr}) AS DOUBLE)')} END"


def to_decimal(expr: str) -> str:
    """Return SQL that casts a double to a decimal via its string representation."""
    return f"CAST(CAST({expr} AS VARCHAR) AS DECIMAL(28, 10))"


def sum_money(expr: str) -> str:
    """Return SQL for an exact sum, rounded to two decimal places (paise)."""
    return f"CAST(round(sum({to_decimal(expr)}), 2) AS DOUBLE)"


def rounded_divide(numerator: str, denominator: str, places: int) -> str:
    """Return SQL that divides two integers to `places` decimal places, rounding half away from zero."""
    scaled_quotient = f"(2 * abs(CAST({numerator} AS HUGEINT)) * {10**places} + {denominator}) // (2 * {denominator})"
    return f"CAST(sign({numerator}) * ({scaled_quotient}) AS DOUBLE) / {10**places}"


def mean(expr: str, places: int) -> str:
    """Return SQL for an exact mean, rounded to `places` decimal places."""
    scaled_sum = f"sum(CAST({to_decimal(expr)} * 10000000000 AS HUGEINT))"
    return rounded_divide(
        scaled_sum, f"(CAST(count({expr}) AS HUGEINT) * 10000000000)", places
    )


def percent(numerator: str, denominator: str, places: int = 3) -> str:
    """Return SQL for an exact percentage, rounded to `places` decimal places."""
    return rounded_divide(f"(100 * {numerator})", denominator, places)


def count_if(condition: str) -> str:
    """Return SQL that counts the rows matching a condition."""
    return f"count(*) FILTER (WHERE {condition})"


FRAUD_COUNT = count_if("is_fraud")
FAILED_COUNT = count_if("status = 'failed'")

STORED_COLUMNS = """transaction_id, original_index, txn_timestamp, sender_bank_code, sender_bank_name, sender_upi_id,
    merchant_upi_id, merchant_category_code, merchant_category_name, merchant_tier, amount, currency, upi_app, status,
    failure_reason, city, device_type, is_fraud, fraud_score, data_source"""

BRONZE = f"""
bronze AS (SELECT * REPLACE ({finite_or_null("fraud_score")} AS fraud_score), 'existing' AS origin FROM bronze_payments)"""

TYPED_BRONZE = f"""{BRONZE},
valued AS (SELECT *, {parse_amount("amount")} AS value, {event_time("txn_timestamp")} AS event_ts FROM bronze)"""


def build_silver_ctes(source: str) -> str:
    """Return the CTEs `ranked` (Bronze records ranked per transaction ID) and `silver` (valid top-ranked rows)."""
    return f"""
ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY transaction_id
            ORDER BY event_ts, {STORED_COLUMNS}, folder_date, origin) AS rank,
        coalesce(transaction_id IS NOT NULL AND sender_bank_code IS NOT NULL AND txn_timestamp IS NOT NULL
            AND value > 0 AND value <= 200000, false) AS passes
    FROM (SELECT *, {parse_amount("amount")} AS value, {event_time("txn_timestamp")} AS event_ts FROM {source})),
silver AS (
    SELECT * EXCLUDE (rank, passes, value) REPLACE (value AS amount),
        CAST(event_ts AS DATE) AS transaction_date,
        CAST(CASE WHEN contains(txn_timestamp, 'T') THEN hour(event_ts) ELSE 12 END AS INT) AS transaction_hour,
        value > 10000 AS is_high_value,
        CASE WHEN value <= 100 THEN 'micro' WHEN value <= 500 THEN 'small' WHEN value <= 2000 THEN 'medium'
            WHEN value <= 10000 THEN 'large' ELSE 'high_value' END AS amount_bucket,
        CASE WHEN fraud_score > 5 THEN 'high_risk' WHEN fraud_score > 2 THEN 'medium_risk'
            ELSE 'low_risk' END AS data_quality_flag,
        CAST(year(event_ts) AS INT) AS partition_year,
        CAST(month(event_ts) AS INT) AS partition_month,
        sender_bank_code AS partition_bank
    FROM ranked WHERE rank = 1 AND passes)"""


SILVER = f"{BRONZE}, {build_silver_ctes('bronze')}"


def parse_payment_json(source: str, json_column: str) -> str:
    """Return SQL that selects the rows of `source` with the payment fields parsed from `json_column`."""
    outside_strings = (
        rf"""regexp_replace({json_column}, '"([^"\\]|\\.)*"', '""', 'g')"""
    )
    is_strict_json = rf"json_valid({json_column}) AND NOT regexp_matches({outside_strings}, '(?i)nan|inf|,\s*[}}\]]')"
    string_fields = ", ".join(
        f"doc ->> '$.{name}' AS {name}"
        for name in STORED_COLUMNS.replace(",", " ").split()
        if name
        not in ("original_index", "txn_timestamp", "amount", "is_fraud", "fraud_score")
    )

    def is_number(name: str) -> str:
        return f"json_type(doc, '$.{name}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"

    return rf"""
    SELECT *, doc IS NULL AS is_corrupt, {string_fields}, doc ->> '$.timestamp' AS txn_timestamp,
        {is_number("amount")} AS amount_is_number,
        CASE WHEN {is_number("amount")} THEN regexp_extract(doc, '"amount"\s*:\s*(-?\d[\d.eE+-]*)', 1)
            ELSE doc ->> '$.amount' END AS amount,
        CASE WHEN json_type(doc, '$.original_index') LIKE '%BIGINT'
            THEN TRY_CAST(doc ->> '$.original_index' AS BIGINT) END AS original_index,
        CASE WHEN json_type(doc, '$.is_fraud') = 'BOOLEAN' THEN (doc ->> '$.is_fraud') = 'true' END AS is_fraud,
        CASE WHEN {is_number("fraud_score")} THEN CAST(doc ->> '$.fraud_score' AS DOUBLE) END AS fraud_score
    FROM (SELECT *, CASE WHEN {is_strict_json} AND regexp_matches({json_column}, '^\s*\{{') THEN {json_column} END AS doc FROM {source})"""


FILE_LINES = rf"""
files AS (
    SELECT *, TRY_CAST(regexp_replace(regexp_extract('/' || object_path, '/year=\d{{4}}/month=\d\d/day=\d\d/'),
        '/year=(\d+)/month=(\d+)/day=(\d+)/', '\1-\2-\3') AS DATE) AS folder_date
    FROM bronze_files),
raw_lines AS (
    SELECT * FROM (SELECT * EXCLUDE (file_text), unnest(string_split_regex(file_text, '\r\n|\r|\n')) AS line FROM files)
    WHERE regexp_matches(line, '[^ \t]')),
lines AS ({parse_payment_json("raw_lines", "line")}),
arrived AS (SELECT {STORED_COLUMNS}, folder_date, 'merged' AS origin FROM lines WHERE NOT is_corrupt)"""

MERGED_SILVER = f"{BRONZE}, {FILE_LINES}, {build_silver_ctes('(FROM bronze UNION ALL BY NAME FROM arrived)')}"

BODIES = f"bodies AS ({parse_payment_json('queue_messages', 'body')})"

VALIDATED = f"""{BODIES},
judged AS (
    SELECT *, {parse_amount("amount")} AS value, {event_time("txn_timestamp")} AS event_ts, CASE
        WHEN is_corrupt THEN 'Malformed body'
        WHEN transaction_id IS NULL THEN 'Missing field: transaction_id'
        WHEN txn_timestamp IS NULL THEN 'Missing field: timestamp'
        WHEN sender_bank_code IS NULL THEN 'Missing field: sender_bank_code'
        WHEN sender_upi_id IS NULL THEN 'Missing field: sender_upi_id'
        WHEN merchant_upi_id IS NULL THEN 'Missing field: merchant_upi_id'
        WHEN merchant_category_code IS NULL THEN 'Missing field: merchant_category_code'
        WHEN amount IS NULL THEN 'Missing field: amount'
        WHEN currency IS NULL THEN 'Missing field: currency'
        WHEN upi_app IS NULL THEN 'Missing field: upi_app'
        WHEN status IS NULL THEN 'Missing field: status'
        WHEN NOT amount_is_number THEN 'Amount not a number'
        WHEN NOT coalesce(value > 0 AND value <= 200000, false) THEN 'Invalid amount: ' || amount
        WHEN sender_bank_code NOT IN (SELECT bank_code FROM dim_bank) THEN 'Unknown bank: ' || sender_bank_code
        WHEN currency <> 'INR' THEN 'Invalid currency: ' || currency END AS rejection
    FROM bodies),
validated AS (
    SELECT *, CASE WHEN is_corrupt THEN 'error' WHEN rejection IS NOT NULL THEN 'invalid' ELSE 'valid' END AS outcome
    FROM judged),
valid AS (SELECT * FROM validated WHERE outcome = 'valid'),
payments AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at, delivery_id) = 1)"""


def velocity_count(time_column: str, tiebreaker: str, window_seconds: int = 300) -> str:
    """Return SQL that counts a sender's rows in a trailing window, excluding timestamp ties that sort later."""
    return f"""(count(*) OVER (PARTITION BY sender_upi_id ORDER BY epoch_us({time_column})
            RANGE BETWEEN {window_seconds * 1_000_000 - 1} PRECEDING AND CURRENT ROW)
        - row_number() OVER (PARTITION BY sender_upi_id, {time_column} ORDER BY {tiebreaker} DESC) + 1)"""


FRAUD_REASON = """CASE WHEN velocity_count >= 5 THEN 'Velocity fraud: ' || velocity_count || ' in 5 mins'
        WHEN is_fraud THEN 'Fraud flag set by simulator' END"""

ROUTED = f"""{VALIDATED},
counted AS (SELECT *, {velocity_count("received_at", "delivery_id")} AS velocity_count FROM valid),
routed AS (
    SELECT *, CAST(received_at AS DATE) AS processing_date FROM (
        SELECT *, {FRAUD_REASON} AS reason, CASE WHEN reason IS NULL THEN 'clean' ELSE 'fraud' END AS route FROM counted
        UNION ALL BY NAME
        SELECT *, rejection AS reason, outcome AS route FROM validated WHERE outcome <> 'valid')),
last_of_day AS (
    SELECT * FROM routed QUALIFY row_number() OVER (
        PARTITION BY route, processing_date, transaction_id ORDER BY received_at DESC, delivery_id DESC) = 1)"""

CARD_PAYMENTS = f"""
card_payments AS (
    SELECT original_index, transaction_id,
        strftime(TIMESTAMP '2024-01-01' + to_seconds(trunc(time_offset)), '%Y-%m-%dT%H:%M:%S') AS txn_timestamp,
        sender_bank_code, sender_upi_id, merchant_upi_id, merchant_category_code, merchant_category_name, merchant_tier,
        CAST(round({to_decimal("amount")}, 2) AS DOUBLE) AS amount, 'INR' AS currency, upi_app, status, city, device_type,
        class_label = 1 AS is_fraud, CAST(round({to_decimal("abs(v1)")} * 0.1, 4) AS DOUBLE) AS fraud_score,
        'creditcard_kaggle' AS data_source, CAST(floor(original_index / 10000) AS BIGINT) AS chunk,
        make_date(2024, (chunk % 12 + 12) % 12 + 1, 1) AS folder_date
    FROM card_history
    WHERE isfinite(time_offset) AND isfinite(v1) AND isfinite(card_history.amount) AND class_label IS NOT NULL)"""

BOTH_PRODUCERS = f"""{ROUTED}, {CARD_PAYMENTS},
both_producers AS (
    SELECT 'live' AS producer, {STORED_COLUMNS}, processing_date AS folder_date FROM last_of_day WHERE route = 'clean'
    UNION ALL BY NAME
    SELECT 'history' AS producer, * EXCLUDE (chunk) REPLACE (CAST(amount AS VARCHAR) AS amount) FROM card_payments)"""
