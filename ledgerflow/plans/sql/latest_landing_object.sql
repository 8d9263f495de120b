-- Per entity, the most recently modified on-layout landing object (DuckDB).
with o as (
    select *, regexp_extract(object_key, '^([a-z_]+)/dt=([0-9]{4}-[0-9]{2}-[0-9]{2})/batch_id=([0-9]{8}_[0-9]{4})/([a-z_]+)\.jsonl$', ['e', 'd', 'b', 'f']) as p
    from landing_objects
),
v as (
    select p.e as entity, object_key, cast(p.d as date) as dt, p.b as batch_id, last_modified, size_bytes
    from o where p.e in ('customers', 'accounts', 'merchants', 'transactions', 'product_events', 'kyc_applications')
      and p.e = p.f
)
select entity, object_key, dt, batch_id, last_modified, size_bytes
from (select *, row_number() over (partition by entity order by last_modified desc, object_key desc) as rn from v)
where rn = 1
