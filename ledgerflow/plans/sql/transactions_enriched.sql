-- The transaction fact: staged transactions with their dimensions (DuckDB).
select t.transaction_id,
       cast(timezone('UTC', t.transaction_timestamp) as date) as transaction_date,
       t.transaction_timestamp as transaction_ts,
       t.account_id, t.customer_id, t.transaction_type,
       tt.label as transaction_type_label, tt.group_code as transaction_flow,
       t.amount, t.fee_amount, t.currency,
       t.status as transaction_status, ts.is_success, t.failure_reason,
       t.merchant_id, m.merchant_name, t.merchant_category,
       m.risk_tier as merchant_risk_tier, m.is_high_risk as is_high_risk_merchant,
       a.account_type, a.account_sub_type, a.plan_tier,
       c.country, c.signup_channel, c.customer_segment, c.risk_segment,
       t.status_updated_at, t.updated_at, t.loaded_at
from stg_transactions t
left join stg_accounts_full a on a.account_id = t.account_id
left join stg_customers c on c.customer_id = t.customer_id
left join stg_merchants m on m.merchant_id = t.merchant_id
left join (select distinct code, label, group_code from reference_codes
           where lookup = 'transaction_type') tt on tt.code = t.transaction_type
left join (select distinct code, is_success from reference_codes
           where lookup = 'transaction_status') ts on ts.code = t.status
