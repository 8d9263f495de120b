-- Headline numbers over all current transactions (DuckDB).
select count(*) as transaction_count,
       coalesce(sum(amount), 0)::decimal(38,2) as gross_transaction_volume,
       coalesce(sum(fee_amount) filter (where transaction_status in ('approved', 'completed', 'success', 'succeeded')), 0)::decimal(38,2) as fee_revenue,
       (count(*) filter (where transaction_status in ('approved', 'completed', 'success', 'succeeded')))::double / nullif(count(*), 0) as transaction_success_rate
from transactions_enriched
