-- Current transactions with success, failure and pending flags (DuckDB).
select e.transaction_id, e.transaction_date, e.transaction_type, e.transaction_status, e.amount,
       e.fee_amount, e.currency, e.merchant_category, e.failure_reason,
       coalesce(e.status_updated_at, e.updated_at) as status_updated_at,
       case when e.transaction_status is null then null
            when s.code is not null then s.is_success
            else e.transaction_status in ('approved', 'completed', 'success', 'succeeded') end
           as is_successful,
       e.transaction_status in ('failed', 'declined', 'error') as is_failed,
       e.transaction_status = 'pending' as is_pending
from transactions_enriched e
left join (select distinct code, is_success from reference_codes
           where lookup = 'transaction_status') s on s.code = e.transaction_status
