-- Newest load per raw source and overall, graded against the freshness limits (DuckDB).
with m as (
    select 'raw_customers' as source, max(loaded_at) as max_loaded_at from raw_customers
    union all select 'raw_accounts', max(loaded_at) from raw_accounts
    union all select 'raw_merchants', max(loaded_at) from raw_merchants
    union all select 'raw_transactions', max(loaded_at) from raw_transactions
    union all select 'raw_product_events', max(loaded_at) from raw_product_events
    union all select 'raw_kyc_applications', max(loaded_at) from raw_kyc_applications
),
a as (select * from m union all select 'all', max(max_loaded_at) from m),
g as (select *, (epoch_us(TIMESTAMPTZ '2026-08-24 00:00:00+00') - epoch_us(max_loaded_at)) / 60000000.0 as age_minutes from a)
select source, max_loaded_at, age_minutes,
       case when age_minutes > (case when source = 'raw_merchants' then 1440 else 20 end) then 'error'
            when age_minutes > (case when source = 'raw_merchants' then 720 else 15 end) then 'warn'
            else 'pass' end as status
from g
