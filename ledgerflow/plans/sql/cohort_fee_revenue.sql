-- Fees by signup month, channel, currency and months since signup (DuckDB).
with cohorts as (
    select customer_id, signup_channel, date_trunc('month', created_at)::date as cohort_month
    from stg_customers where created_at is not null
), sizes as (
    select cohort_month, signup_channel, count(*) as cohort_size from cohorts group by all
), fees as (
    select c.cohort_month, c.signup_channel, t.currency,
           date_diff('month', c.cohort_month, t.transaction_timestamp::date)::int as month_number,
           count(distinct t.customer_id) as active_customers,
           sum(coalesce(t.fee_amount, 0)) as fee_revenue
    from stg_transactions t join cohorts c using (customer_id)
    where t.transaction_timestamp is not null
      and lower(t.status) in ('approved', 'completed', 'success', 'succeeded')
    group by all
), running as (
    select f.*, (select sum(g.fee_revenue) from fees g where g.cohort_month = f.cohort_month
                 and g.signup_channel is not distinct from f.signup_channel
                 and g.currency is not distinct from f.currency
                 and g.month_number <= f.month_number) as cumulative_fee_revenue
    from fees f
)
select r.cohort_month, r.signup_channel, currency, month_number, cohort_size, active_customers,
       fee_revenue, cumulative_fee_revenue,
       cumulative_fee_revenue::double / cohort_size as revenue_per_customer
from running r join sizes s
  on s.cohort_month = r.cohort_month and s.signup_channel is not distinct from r.signup_channel
