-- Raw transaction versions with a broken account reference (DuckDB).
with owners as (
    select account_id, customer_id from (
        select payload ->> 'account_id' as account_id, payload ->> 'customer_id' as customer_id,
               row_number() over (partition by payload ->> 'account_id'
                   order by loaded_at desc nulls last, dt desc nulls last,
                            batch_id desc nulls last, raw_record_hash asc) as rn
        from raw_accounts where payload ->> 'account_id' is not null) where rn = 1
),
t as (
    select raw_transaction_id, payload ->> 'transaction_id' as transaction_id,
           payload ->> 'account_id' as account_id, payload ->> 'customer_id' as customer_id
    from raw_transactions
),
f as (
    select t.raw_transaction_id, t.transaction_id,
           case when nullif(t.account_id, '') is null then 'null_account'
                when nullif(t.customer_id, '') is null then 'null_customer'
                when o.account_id is null then 'unknown_account'
                when o.customer_id is distinct from t.customer_id then 'wrong_owner' end as fault
    from t left join owners o on o.account_id = t.account_id
)
select * from f where fault is not null
