-- By date and currency: counts, gross volume over all statuses, zero fee revenue (DuckDB).
select transaction_date, currency,
       count(*) as transaction_count,
       count(*) filter (where transaction_status in ('approved', 'completed', 'success', 'succeeded')) as completed_transaction_count,
       count(*) filter (where transaction_status in ('failed', 'declined', 'error')) as failed_transaction_count,
       sum(amount)::decimal(38,2) as gross_transaction_volume,
       0::decimal(38,2) as fee_revenue,
       sum(amount)::double / nullif(count(amount), 0) as average_transaction_value,
       (count(*) filter (where transaction_status in ('approved', 'completed', 'success', 'succeeded')))::double / count(*) as transaction_success_rate
from transactions_enriched
group by 1, 2
