-- Transaction-grain finance detail (DuckDB).
select transaction_id, transaction_date, transaction_ts, customer_id, account_id, account_type,
       plan_tier, transaction_type, transaction_status, amount, fee_amount, currency,
       merchant_id, merchant_name, merchant_category, country, signup_channel
from transactions_enriched
