-- Idempotency keys occurring more than once per raw table (DuckDB).
select * from (
    select 'raw_customers' as table_name, source_object_key, raw_record_hash, count(*) as occurrences from raw_customers group by 2, 3
    union all select 'raw_accounts', source_object_key, raw_record_hash, count(*) from raw_accounts group by 2, 3
    union all select 'raw_merchants', source_object_key, raw_record_hash, count(*) from raw_merchants group by 2, 3
    union all select 'raw_transactions', source_object_key, raw_record_hash, count(*) from raw_transactions group by 2, 3
    union all select 'raw_product_events', source_object_key, raw_record_hash, count(*) from raw_product_events group by 2, 3
    union all select 'raw_kyc_applications', source_object_key, raw_record_hash, count(*) from raw_kyc_applications group by 2, 3
) where occurrences > 1
