-- One row per account and each of its transactions (DuckDB).
select a.account_id, a.customer_id, a.account_type, a.account_status, a.customer_status,
       e.transaction_id, e.transaction_ts, e.amount, e.transaction_status
from customer_accounts a left join transactions_enriched e on e.account_id = a.account_id
