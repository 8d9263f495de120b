-- Counts and referential checks inside the greatest transactions batch (DuckDB).
with b as (select max(batch_id) as batch_id from raw_transactions),
c as (select payload ->> 'customer_id' as customer_id from raw_customers where batch_id = (select batch_id from b)),
a as (select payload ->> 'account_id' as account_id, payload ->> 'customer_id' as customer_id from raw_accounts where batch_id = (select batch_id from b)),
m as (select payload ->> 'merchant_id' as merchant_id from raw_merchants where batch_id = (select batch_id from b)),
t as (select payload ->> 'account_id' as account_id, payload ->> 'customer_id' as customer_id, payload ->> 'merchant_id' as merchant_id from raw_transactions where batch_id = (select batch_id from b)),
e as (select payload ->> 'account_id' as account_id, payload ->> 'customer_id' as customer_id from raw_product_events where batch_id = (select batch_id from b)),
k as (select payload ->> 'customer_id' as customer_id from raw_kyc_applications where batch_id = (select batch_id from b))
select 'raw_customers' as check_name, (select count(*) from c) as value
union all select 'raw_accounts', (select count(*) from a)
union all select 'raw_merchants', (select count(*) from m)
union all select 'raw_transactions', (select count(*) from t)
union all select 'raw_product_events', (select count(*) from e)
union all select 'raw_kyc_applications', (select count(*) from k)
union all select 'accounts_without_customer', (select count(*) from a where not exists (select 1 from c where c.customer_id = a.customer_id))
union all select 'transactions_without_account', (select count(*) from t where not exists (select 1 from a where a.account_id = t.account_id))
union all select 'transaction_customer_mismatch', (select count(*) from t join a on a.account_id = t.account_id where t.customer_id <> a.customer_id)
union all select 'transactions_without_merchant', (select count(*) from t where nullif(t.merchant_id, '') is not null and not exists (select 1 from m where m.merchant_id = t.merchant_id))
union all select 'product_events_without_customer', (select count(*) from e where not exists (select 1 from c where c.customer_id = e.customer_id))
union all select 'product_events_without_account', (select count(*) from e where nullif(e.account_id, '') is not null and not exists (select 1 from a where a.account_id = e.account_id))
union all select 'product_event_customer_account_mismatch', (select count(*) from e join a on a.account_id = e.account_id where nullif(e.account_id, '') is not null and e.customer_id <> a.customer_id)
union all select 'kyc_applications_without_customer', (select count(*) from k where not exists (select 1 from raw_customers rc where rc.payload ->> 'customer_id' = k.customer_id))
union all select 'customers_without_kyc', (select count(*) from c where not exists (select 1 from k where k.customer_id = c.customer_id))
