-- Failed, declined and errored transactions (DuckDB).
select transaction_id, transaction_date, transaction_status, failure_reason, amount, currency,
       transaction_type, merchant_category
from fin_transactions_current
where is_failed
