-- Transaction history of the daily 21:30 UTC snapshot runs over staged transactions (DuckDB).
with runs as (
    select timezone('UTC', d + interval 21 hour + interval 30 minute) as cut
    from range(TIMESTAMP '2026-06-01 00:00:00', TIMESTAMP '2026-08-24 00:00:00', interval 1 day) t(d)
),
cust as (
    select r.cut, c.customer_id from runs r
    join (select payload ->> 'customer_id' as customer_id, min(loaded_at) as first_at
          from raw_customers where payload ->> 'customer_id' is not null group by 1) c
      on c.first_at <= r.cut
),
acct as (
    select * from (
        select r.cut, payload ->> 'account_id' as account_id, payload ->> 'customer_id' as customer_id,
               row_number() over (partition by r.cut, payload ->> 'account_id'
                   order by a.loaded_at desc nulls last, a.dt desc nulls last,
                            a.batch_id desc nulls last, a.raw_record_hash) as rn
        from runs r join raw_accounts a on a.loaded_at <= r.cut
        where payload ->> 'account_id' is not null) where rn = 1
),
acct_staged as (
    select a.cut, a.account_id, a.customer_id from acct a
    join cust c on c.cut = a.cut and c.customer_id = a.customer_id
),
v as (
    select payload ->> 'transaction_id' as transaction_id,
           payload ->> 'account_id' as account_id,
           payload ->> 'customer_id' as customer_id,
           lower(nullif(payload ->> 'status', '')) as status,
           try_cast(nullif(payload ->> 'amount', '') as decimal(18,2)) as amount,
           try_cast(nullif(payload ->> 'fee_amount', '') as decimal(18,2)) as fee_amount,
           payload ->> 'failure_reason' as failure_reason,
           coalesce(try_cast(nullif(coalesce(payload ->> 'updated_at', payload ->> 'status_updated_at'), '') as timestamptz), loaded_at) as updated_at,
           try_cast(nullif(coalesce(payload ->> 'status_updated_at', payload ->> 'updated_at'), '') as timestamptz) as rank_time,
           loaded_at, dt, batch_id, raw_record_hash
    from raw_transactions where payload ->> 'transaction_id' is not null
),
latest as (
    select * from (
        select r.cut, v.*, row_number() over (partition by r.cut, v.transaction_id
            order by v.rank_time desc nulls last, v.loaded_at desc nulls last, v.dt desc nulls last,
                     v.batch_id desc nulls last, v.raw_record_hash) as rn
        from runs r join v on v.loaded_at <= r.cut) where rn = 1
),
state as (
    select l.* from latest l
    join acct_staged a on a.cut = l.cut and a.account_id = l.account_id and a.customer_id = l.customer_id
    join cust c on c.cut = l.cut and c.customer_id = l.customer_id
),
rec as (
    select *, max(updated_at) over (partition by transaction_id order by cut
                                    rows between unbounded preceding and 1 preceding) as prev_max
    from state
)
select transaction_id, account_id, customer_id, status, amount, fee_amount, failure_reason,
       updated_at, updated_at as valid_from,
       lead(updated_at) over (partition by transaction_id order by cut) as valid_to
from rec where prev_max is null or updated_at > prev_max
