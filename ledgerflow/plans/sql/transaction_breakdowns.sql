-- Count and volume by status, by type and by merchant category (DuckDB).
select 'status' as dimension, transaction_status as value, count(*) as transaction_count,
       sum(amount)::decimal(38,2) as volume
from fin_transactions_current group by 2
union all
select 'type', transaction_type, count(*), sum(amount)::decimal(38,2)
from fin_transactions_current group by 2
union all
select 'merchant_category', merchant_category, count(*), sum(amount)::decimal(38,2)
from fin_transactions_current group by 2
