-- Row counts from raw to staged to fact, and fact rows lacking parents (DuckDB).
select 'raw' as layer, 'raw_customers' as table_name, count(*) as rows from raw_customers
union all select 'raw', 'raw_accounts', count(*) from raw_accounts
union all select 'raw', 'raw_merchants', count(*) from raw_merchants
union all select 'raw', 'raw_transactions', count(*) from raw_transactions
union all select 'raw', 'raw_product_events', count(*) from raw_product_events
union all select 'raw', 'raw_kyc_applications', count(*) from raw_kyc_applications
union all select 'staging', 'stg_customers', count(*) from stg_customers
union all select 'staging', 'stg_accounts', count(*) from stg_accounts
union all select 'staging', 'stg_merchants', count(*) from stg_merchants
union all select 'staging', 'stg_transactions', count(*) from stg_transactions
union all select 'staging', 'stg_product_events', count(*) from stg_product_events
union all select 'staging', 'stg_kyc_applications', count(*) from stg_kyc_applications
union all select 'fact', 'transactions_enriched', count(*) from transactions_enriched
union all select 'fact', 'enriched_without_account', count(*) from transactions_enriched e
    where not exists (select 1 from stg_accounts a where a.account_id = e.account_id)
union all select 'fact', 'enriched_without_customer', count(*) from transactions_enriched e
    where not exists (select 1 from stg_customers c where c.customer_id = e.customer_id)
