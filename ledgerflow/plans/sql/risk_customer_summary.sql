-- Per customer from its history, falling back to the current row (DuckDB).
with h as (
    select customer_id, count(*) as n, min(valid_from) as first_at, max(valid_from) as latest_at,
           bool_or(kyc_status = 'manual_review') as mr, bool_or(kyc_status = 'rejected') as rej,
           max(case when valid_to is null then valid_from end) as open_from
    from snapshot_customers group by 1
)
select c.customer_id, c.kyc_status as current_kyc_status, c.risk_segment,
       coalesce(h.n, 1) as version_count,
       case when h.n is null then c.updated_at else h.first_at end as first_seen_at,
       case when h.n is null then c.updated_at else h.latest_at end as latest_seen_at,
       case when h.n is null then c.kyc_status = 'manual_review' else h.mr end as ever_manual_review,
       case when h.n is null then c.kyc_status = 'rejected' else h.rej end as ever_rejected,
       case when h.n is null then c.updated_at else h.open_from end as current_version_started_at
from stg_customers c left join h on h.customer_id = c.customer_id
