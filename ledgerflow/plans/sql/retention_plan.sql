-- Rows per raw table loaded before its retention cutoff at 2026-08-24 (DuckDB).
with r(table_name, retention_days) as (values ('raw_customers', 30), ('raw_accounts', 30),
    ('raw_merchants', 30), ('raw_transactions', 7), ('raw_product_events', 7),
    ('raw_kyc_applications', 14)),
l as (
    select 'raw_customers' as table_name, loaded_at from raw_customers
    union all select 'raw_accounts', loaded_at from raw_accounts
    union all select 'raw_merchants', loaded_at from raw_merchants
    union all select 'raw_transactions', loaded_at from raw_transactions
    union all select 'raw_product_events', loaded_at from raw_product_events
    union all select 'raw_kyc_applications', loaded_at from raw_kyc_applications
)
select r.table_name, cast(r.retention_days as integer) as retention_days,
       TIMESTAMPTZ '2026-08-24 00:00:00+00' - to_days(r.retention_days) as cutoff,
       count(*) filter (where l.loaded_at < TIMESTAMPTZ '2026-08-24 00:00:00+00' - to_days(r.retention_days)) as rows_to_delete,
       count(*) filter (where not (l.loaded_at < TIMESTAMPTZ '2026-08-24 00:00:00+00' - to_days(r.retention_days))
                        or l.loaded_at is null) as rows_to_keep
from r join l using (table_name)
group by 1, 2, 3
