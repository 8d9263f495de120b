-- Customer reporting view (DuckDB).
select c.customer_id, c.first_name, c.last_name, c.email, c.country, c.city, c.signup_channel,
       c.customer_segment, c.employment_status, c.income_band, c.risk_segment,
       p.customer_status, c.created_at, p.latest_kyc_status, p.latest_kyc_level,
       p.is_kyc_approved, p.days_since_signup
from stg_customers c join customer_profile p on p.customer_id = c.customer_id
