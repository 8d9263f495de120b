-- Raw transactions per account ID found in no raw account row (DuckDB).
select payload ->> 'account_id' as account_id, count(*) as transactions
from raw_transactions t
where not exists (select 1 from raw_accounts a
                  where a.payload ->> 'account_id' = t.payload ->> 'account_id')
group by 1
