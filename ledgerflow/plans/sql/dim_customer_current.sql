-- Current customer dimension at 2026-08-24 (DuckDB).
select customer_id,
       case when first_name is null and last_name is null then null
            else concat_ws(' ', first_name, last_name) end as full_name,
       email, country, signup_channel, kyc_status,
       kyc_status = 'approved' as is_kyc_approved,
       created_at,
       cast(trunc((epoch_us(TIMESTAMPTZ '2026-08-24 00:00:00+00') - epoch_us(created_at)) / 86400000000.0) as integer) as customer_age_days
from stg_customers
