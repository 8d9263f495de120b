-- By UTC event date: events, distinct customers and sessions, named event counts (DuckDB).
select cast(timezone('UTC', event_timestamp) as date) as event_date,
       count(*) as event_count,
       count(distinct customer_id) as active_customers,
       count(distinct session_id) as sessions,
       count(*) filter (where event_name = 'app_opened') as app_opens,
       count(*) filter (where event_name = 'signup_started') as signup_started,
       count(*) filter (where event_name = 'signup_completed') as signup_completed,
       count(*) filter (where event_name = 'kyc_started') as kyc_started,
       count(*) filter (where event_name = 'kyc_submitted') as kyc_submitted,
       count(*) filter (where event_name = 'transfer_started') as transfer_started,
       count(*) filter (where event_name = 'transfer_completed') as transfer_completed
from stg_product_events
group by 1
