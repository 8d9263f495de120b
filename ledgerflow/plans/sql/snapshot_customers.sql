-- Customer history of the daily 21:30 UTC snapshot runs, 2026-06-01 to 2026-08-23 (DuckDB).
with runs as (
    select timezone('UTC', d + interval 21 hour + interval 30 minute) as cut
    from range(TIMESTAMP '2026-06-01 00:00:00', TIMESTAMP '2026-08-24 00:00:00', interval 1 day) t(d)
),
v as (
    select payload ->> 'customer_id' as customer_id,
           lower(nullif(payload ->> 'email', '')) as email,
           lower(nullif(payload ->> 'signup_channel', '')) as signup_channel,
           nullif(payload ->> 'customer_segment', '') as customer_segment,
           nullif(payload ->> 'risk_segment', '') as risk_segment,
           lower(nullif(payload ->> 'kyc_status', '')) as kyc_status,
           coalesce(try_cast(nullif(payload ->> 'updated_at', '') as timestamptz), loaded_at) as updated_at,
           try_cast(nullif(payload ->> 'updated_at', '') as timestamptz) as rank_time,
           loaded_at, dt, batch_id, raw_record_hash
    from raw_customers where payload ->> 'customer_id' is not null
),
state as (
    select * from (
        select r.cut, v.*, row_number() over (partition by r.cut, v.customer_id
            order by v.rank_time desc nulls last, v.loaded_at desc nulls last, v.dt desc nulls last,
                     v.batch_id desc nulls last, v.raw_record_hash) as rn
        from runs r join v on v.loaded_at <= r.cut) where rn = 1
),
rec as (
    select *, max(updated_at) over (partition by customer_id order by cut
                                    rows between unbounded preceding and 1 preceding) as prev_max
    from state
)
select customer_id, email, signup_channel, customer_segment, risk_segment, kyc_status, updated_at,
       updated_at as valid_from,
       lead(updated_at) over (partition by customer_id order by cut) as valid_to
from rec where prev_max is null or updated_at > prev_max
