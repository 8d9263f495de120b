-- Each transaction against all of its customer's in the 24 hours up to it (DuckDB).
select t.transaction_id, t.customer_id, t.transaction_timestamp,
       count(*) filter (where o.transaction_timestamp > t.transaction_timestamp - interval 1 hour)
           as transactions_1h,
       count(*) as transactions_24h,
       count(*) filter (where lower(o.status) in ('failed', 'declined', 'error')) as failed_24h,
       count(distinct o.merchant_id) as merchants_24h,
       coalesce(sum(o.amount) filter (where o.currency is not distinct from t.currency), 0) as amount_24h
from stg_transactions t
join stg_transactions o
  on o.customer_id = t.customer_id and o.transaction_timestamp <= t.transaction_timestamp
 and o.transaction_timestamp > t.transaction_timestamp - interval 24 hours
group by t.transaction_id, t.customer_id, t.transaction_timestamp, t.currency
