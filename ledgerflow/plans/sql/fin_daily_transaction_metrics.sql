-- Daily totals across currencies (DuckDB).
select transaction_date,
       count(*) as transaction_count,
       count(*) filter (where transaction_status in ('approved', 'completed', 'success', 'succeeded')) as completed_transaction_count,
       count(*) filter (where transaction_status in ('failed', 'declined', 'error')) as failed_transaction_count,
       count(*) filter (where transaction_status = 'pending') as pending_transaction_count,
       coalesce(sum(amount), 0)::decimal(38,2) as gross_transaction_volume,
       coalesce(sum(amount) filter (where transaction_status in ('approved', 'completed', 'success', 'succeeded')), 0)::decimal(38,2) as completed_transaction_volume,
       coalesce(sum(fee_amount) filter (where transaction_status in ('approved', 'completed', 'success', 'succeeded')), 0)::decimal(38,2) as fee_revenue,
       sum(amount)::double / nullif(count(amount), 0) as average_transaction_amount,
       (count(*) filter (where transaction_status in ('approved', 'completed', 'success', 'succeeded')))::double / count(*) as transaction_success_rate
from transactions_enriched
group by 1
