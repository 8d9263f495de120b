-- Staged child rows whose non-null reference has no parent (DuckDB).
select 'stg_accounts.customer_id' as check_name, account_id as row_key, customer_id as orphan_value
from stg_accounts a where customer_id is not null and customer_id not in (select customer_id from stg_customers where customer_id is not null)
union all
select 'stg_transactions.account_id', transaction_id, account_id from stg_transactions
where account_id is not null and account_id not in (select account_id from stg_accounts where account_id is not null)
union all
select 'stg_transactions.customer_id', transaction_id, customer_id from stg_transactions
where customer_id is not null and customer_id not in (select customer_id from stg_customers where customer_id is not null)
union all
select 'stg_transactions.merchant_id', transaction_id, merchant_id from stg_transactions
where merchant_id is not null and merchant_id not in (select merchant_id from stg_merchants where merchant_id is not null)
union all
select 'stg_product_events.customer_id', event_id, customer_id from stg_product_events
where customer_id is not null and customer_id not in (select customer_id from stg_customers where customer_id is not null)
union all
select 'stg_kyc_applications.customer_id', kyc_application_id, customer_id from stg_kyc_applications
where customer_id is not null and customer_id not in (select customer_id from stg_customers where customer_id is not null)
union all
select 'stg_accounts.plan_tier', account_id, plan_tier from stg_accounts
where plan_tier is not null and plan_tier not in (select code from reference_codes where lookup = 'plan_tier' and code is not null)
union all
select 'stg_accounts.account_type', account_id, account_type from stg_accounts
where account_type is not null and account_type not in (select code from reference_codes where lookup = 'account_type' and code is not null)
