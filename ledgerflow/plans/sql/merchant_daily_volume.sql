-- Per merchant and transaction date: counts, volume and fees (DuckDB).
select merchant_id, transaction_date,
       count(*) as transaction_count,
       count(*) filter (where is_success) as successful_transaction_count,
       coalesce(sum(amount), 0)::decimal(38,2) as gross_transaction_volume,
       coalesce(sum(amount) filter (where is_success), 0)::decimal(38,2) as successful_volume,
       coalesce(sum(fee_amount), 0)::decimal(38,2) as fee_revenue
from transactions_enriched
where merchant_id is not null
group by 1, 2
