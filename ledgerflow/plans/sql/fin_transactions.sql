-- Labelled transactions with the code-list success flag, else the success words (DuckDB).
select e.transaction_id, e.transaction_date, e.customer_id, e.account_id,
       e.transaction_type_label, e.transaction_status, s.label as transaction_status_label,
       case when e.transaction_status is null then null
            when s.code is not null then s.is_success
            else e.transaction_status in ('approved', 'completed', 'success', 'succeeded') end
           as is_successful_transaction,
       e.amount, e.currency, e.merchant_name
from transactions_enriched e
left join (select distinct code, label, is_success from reference_codes
           where lookup = 'transaction_status') s on s.code = e.transaction_status
