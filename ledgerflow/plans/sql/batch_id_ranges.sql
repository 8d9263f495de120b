-- For the 25 newest batches per entity: count and min/max well-formed IDs (DuckDB).
with ids as (
    select 'customers' as entity, batch_id, payload ->> 'customer_id' as id from raw_customers
    where regexp_full_match(payload ->> 'customer_id', 'C[0-9]{5}') and batch_id is not null
    union all
    select 'accounts', batch_id, payload ->> 'account_id' from raw_accounts
    where regexp_full_match(payload ->> 'account_id', 'A[0-9]{6}') and batch_id is not null
    union all
    select 'merchants', batch_id, payload ->> 'merchant_id' from raw_merchants
    where regexp_full_match(payload ->> 'merchant_id', 'M[0-9]{6}') and batch_id is not null
),
top as (
    select entity, batch_id from (
        select entity, batch_id, row_number() over (partition by entity order by batch_id desc) as r
        from (select distinct entity, batch_id from ids)) where r <= 25
)
select i.entity, i.batch_id, count(*) as rows, min(id) as min_id, max(id) as max_id,
       min(cast(substr(id, 2) as bigint)) as min_number, max(cast(substr(id, 2) as bigint)) as max_number
from ids i join top using (entity, batch_id)
group by 1, 2
