-- Customer profile with latest KYC, age and days since signup at 2026-08-24 (DuckDB).
select c.customer_id, c.signup_channel, c.customer_segment, c.risk_segment, c.country,
       c.created_at, c.kyc_status as customer_status, k.latest_kyc_status, k.latest_kyc_level,
       coalesce(k.is_kyc_approved, false) as is_kyc_approved,
       coalesce(k.is_kyc_rejected, false) as is_kyc_rejected,
       coalesce(k.is_kyc_pending, false) as is_kyc_pending,
       coalesce(k.is_kyc_manual_review, false) as is_kyc_manual_review,
       coalesce(k.is_kyc_expired, false) as is_kyc_expired,
       cast(2026 - year(c.date_of_birth)
            - case when month(c.date_of_birth) > 8
                     or (month(c.date_of_birth) = 8 and day(c.date_of_birth) > 24) then 1 else 0 end
            as integer) as customer_age,
       cast(date_diff('day', cast(timezone('UTC', c.created_at) as date), DATE '2026-08-24') as integer) as days_since_signup
from stg_customers c
left join customer_kyc_status k on k.customer_id = c.customer_id
