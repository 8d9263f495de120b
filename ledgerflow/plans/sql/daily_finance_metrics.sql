-- Daily finance metrics by transaction date and currency over staged transactions (DuckDB).
-- Only staged columns feed these metrics, so the dimension joins of the fact are not needed.
select
    cast(timezone('UTC', transaction_timestamp) as date) as transaction_date,
    currency,
    count(*) as transaction_count,
    count(*) filter (where status in ('approved', 'completed', 'success', 'succeeded')) as approved_transaction_count,
    count(*) filter (where status = 'declined') as declined_transaction_count,
    count(*) filter (where status in ('failed', 'error')) as failed_transaction_count,
    coalesce(sum(amount) filter (where status in ('approved', 'completed', 'success', 'succeeded')), 0)::decimal(38,2) as approved_transaction_amount,
    (sum(amount) filter (where status in ('approved', 'completed', 'success', 'succeeded')))::double
        / nullif(count(amount) filter (where status in ('approved', 'completed', 'success', 'succeeded')), 0) as average_approved_transaction_amount,
    (count(*) filter (where status in ('approved', 'completed', 'success', 'succeeded')))::double / count(*) as transaction_success_rate
from stg_transactions
group by 1, 2
