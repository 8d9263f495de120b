-- Raw row counts per table and batch (DuckDB).
select 'raw_customers' as table_name, dt, batch_id, count(*) as rows from raw_customers group by 2, 3
union all select 'raw_accounts', dt, batch_id, count(*) from raw_accounts group by 2, 3
union all select 'raw_merchants', dt, batch_id, count(*) from raw_merchants group by 2, 3
union all select 'raw_transactions', dt, batch_id, count(*) from raw_transactions group by 2, 3
union all select 'raw_product_events', dt, batch_id, count(*) from raw_product_events group by 2, 3
union all select 'raw_kyc_applications', dt, batch_id, count(*) from raw_kyc_applications group by 2, 3
