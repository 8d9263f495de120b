-- Keys repeated in the staged tables and load IDs repeated in event and KYC raws (DuckDB).
select 'stg_customers.customer_id' as check_name, customer_id as key_value, count(*) as occurrences from stg_customers where customer_id is not null group by 2 having count(*) > 1
union all select 'stg_accounts.account_id', account_id, count(*) from stg_accounts where account_id is not null group by 2 having count(*) > 1
union all select 'stg_merchants.merchant_id', merchant_id, count(*) from stg_merchants where merchant_id is not null group by 2 having count(*) > 1
union all select 'stg_transactions.transaction_id', transaction_id, count(*) from stg_transactions where transaction_id is not null group by 2 having count(*) > 1
union all select 'stg_product_events.event_id', event_id, count(*) from stg_product_events where event_id is not null group by 2 having count(*) > 1
union all select 'stg_kyc_applications.kyc_application_id', kyc_application_id, count(*) from stg_kyc_applications where kyc_application_id is not null group by 2 having count(*) > 1
union all select 'raw_product_events.raw_product_event_id', raw_product_event_id, count(*) from raw_product_events where raw_product_event_id is not null group by 2 having count(*) > 1
union all select 'raw_kyc_applications.raw_kyc_application_id', raw_kyc_application_id, count(*) from raw_kyc_applications where raw_kyc_application_id is not null group by 2 having count(*) > 1
