-- Latest raw version of the highest-numbered valid entities (DuckDB).
with c as (
    select payload ->> 'customer_id' as business_id, raw_record_hash, loaded_at,
           row_number() over (partition by payload ->> 'customer_id' order by loaded_at desc nulls last, dt desc nulls last, batch_id desc nulls last, raw_record_hash) as rn
    from raw_customers where regexp_full_match(payload ->> 'customer_id', 'C[0-9]{5}')
),
a as (
    select payload ->> 'account_id' as business_id, payload ->> 'customer_id' as customer_id, raw_record_hash, loaded_at,
           row_number() over (partition by payload ->> 'account_id' order by loaded_at desc nulls last, dt desc nulls last, batch_id desc nulls last, raw_record_hash) as rn
    from raw_accounts where regexp_full_match(payload ->> 'account_id', 'A[0-9]{6}')
),
m as (
    select payload ->> 'merchant_id' as business_id, raw_record_hash, loaded_at,
           row_number() over (partition by payload ->> 'merchant_id' order by loaded_at desc nulls last, dt desc nulls last, batch_id desc nulls last, raw_record_hash) as rn
    from raw_merchants where regexp_full_match(payload ->> 'merchant_id', 'M[0-9]{6}')
),
t as (
    select payload ->> 'transaction_id' as business_id, payload ->> 'account_id' as account_id, raw_record_hash, loaded_at,
           row_number() over (partition by payload ->> 'transaction_id' order by loaded_at desc nulls last, dt desc nulls last, batch_id desc nulls last, raw_record_hash) as rn
    from raw_transactions where nullif(payload ->> 'transaction_id', '') is not null
)
select * from (select 'customers' as entity, business_id, raw_record_hash, loaded_at from c where rn = 1
               order by cast(substr(business_id, 2) as bigint) desc limit 5000)
union all
select * from (select 'accounts', business_id, raw_record_hash, loaded_at from a
               where rn = 1 and customer_id in (select payload ->> 'customer_id' from raw_customers)
               order by cast(substr(business_id, 2) as bigint) desc limit 10000)
union all
select * from (select 'merchants', business_id, raw_record_hash, loaded_at from m where rn = 1
               order by cast(substr(business_id, 2) as bigint) desc limit 1000)
union all
select * from (select 'transactions', business_id, raw_record_hash, loaded_at from t
               where rn = 1 and account_id in (select payload ->> 'account_id' from raw_accounts)
               order by business_id desc limit 5000)
