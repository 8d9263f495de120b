-- stg_accounts with the object key of the staged version (DuckDB).
with cust as (
    select distinct payload ->> 'customer_id' as customer_id
    from raw_customers where payload ->> 'customer_id' is not null
),
v as (
    select payload ->> 'account_id' as account_id, payload ->> 'customer_id' as customer_id,
           source_object_key,
           row_number() over (partition by payload ->> 'account_id'
               order by loaded_at desc nulls last, dt desc nulls last, batch_id desc nulls last,
                        raw_record_hash asc) as rn
    from raw_accounts where payload ->> 'account_id' is not null
)
select a.*, v.source_object_key as source_file_path
from stg_accounts a join v on v.account_id = a.account_id and v.rn = 1
