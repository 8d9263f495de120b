-- Staged transactions with a negative amount (DuckDB).
select transaction_id, amount from stg_transactions where amount < 0
