-- Pass or fail every transactions batch with the first failing condition (DuckDB).
with b as (select distinct batch_id from raw_transactions where batch_id is not null),
c as (select batch_id, payload ->> 'customer_id' as customer_id from raw_customers),
a as (select batch_id, payload ->> 'account_id' as account_id, payload ->> 'customer_id' as customer_id from raw_accounts),
t as (select batch_id, payload ->> 'account_id' as account_id, payload ->> 'customer_id' as customer_id from raw_transactions),
n as (
    select b.batch_id,
        (select count(*) from c where c.batch_id = b.batch_id) as customers,
        (select count(*) from a where a.batch_id = b.batch_id) as accounts,
        (select count(*) from t where t.batch_id = b.batch_id) as transactions,
        (select count(*) from a where a.batch_id = b.batch_id
            and not exists (select 1 from c where c.batch_id = a.batch_id and c.customer_id = a.customer_id)) as awc,
        (select count(*) from t where t.batch_id = b.batch_id
            and not exists (select 1 from a where a.batch_id = t.batch_id and a.account_id = t.account_id)) as twa,
        (select count(*) from t join a on a.batch_id = t.batch_id and a.account_id = t.account_id
            where t.batch_id = b.batch_id and t.customer_id <> a.customer_id) as tcm
    from b
)
select batch_id,
       case when customers > 0 and accounts > 0 and transactions > 0 and awc = 0 and twa = 0 and tcm = 0
            then true else false end as passed,
       case when customers <= 0 then 'no_customers'
            when accounts <= 0 then 'no_accounts'
            when transactions <= 0 then 'no_transactions'
            when awc > 0 then 'accounts_without_customer'
            when twa > 0 then 'transactions_without_account'
            when tcm > 0 then 'transaction_customer_mismatch' end as reason
from n
