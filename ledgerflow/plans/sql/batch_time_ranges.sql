-- For the 25 newest batches of transactions and product events: count and time range (DuckDB).
with t as (
    select 'transactions' as entity, batch_id,
           try_cast(nullif(payload ->> 'transaction_timestamp', '') as timestamptz) as ts
    from raw_transactions where batch_id is not null
    union all
    select 'product_events', batch_id,
           try_cast(nullif(payload ->> 'event_timestamp', '') as timestamptz)
    from raw_product_events where batch_id is not null
),
top as (
    select entity, batch_id from (
        select entity, batch_id, row_number() over (partition by entity order by batch_id desc) as r
        from (select distinct entity, batch_id from t)) where r <= 25
)
select entity, batch_id, count(*) as rows, min(ts) as first_time, max(ts) as last_time
from t join top using (entity, batch_id)
group by 1, 2
