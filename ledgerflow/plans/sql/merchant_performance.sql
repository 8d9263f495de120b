-- Per merchant and attributes: outcome counts, volume, fees, first/latest transaction (DuckDB).
select e.merchant_id, e.merchant_name, e.merchant_category, m.merchant_country, m.merchant_city,
       e.merchant_risk_tier, e.is_high_risk_merchant,
       count(*) as transaction_count,
       count(*) filter (where e.is_success) as successful_transaction_count,
       count(*) filter (where e.is_success is not true) as unsuccessful_transaction_count,
       sum(e.amount)::decimal(38,2) as gross_transaction_volume,
       sum(e.amount)::double / nullif(count(e.amount), 0) as average_transaction_value,
       coalesce(sum(e.fee_amount), 0)::decimal(38,2) as fee_revenue,
       min(e.transaction_ts) as first_transaction_ts,
       max(e.transaction_ts) as latest_transaction_ts,
       max(e.loaded_at) as latest_ingested_at
from transactions_enriched e
left join stg_merchants m on m.merchant_id = e.merchant_id
where e.merchant_id is not null
group by 1, 2, 3, 4, 5, 6, 7
