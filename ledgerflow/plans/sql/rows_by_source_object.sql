-- Raw row counts and distinct load times per table and source file (DuckDB).
select 'raw_customers' as table_name, source_object_key, count(*) as rows, count(distinct loaded_at) as loads from raw_customers group by 2
union all select 'raw_accounts', source_object_key, count(*), count(distinct loaded_at) from raw_accounts group by 2
union all select 'raw_merchants', source_object_key, count(*), count(distinct loaded_at) from raw_merchants group by 2
union all select 'raw_transactions', source_object_key, count(*), count(distinct loaded_at) from raw_transactions group by 2
union all select 'raw_product_events', source_object_key, count(*), count(distinct loaded_at) from raw_product_events group by 2
union all select 'raw_kyc_applications', source_object_key, count(*), count(distinct loaded_at) from raw_kyc_applications group by 2
