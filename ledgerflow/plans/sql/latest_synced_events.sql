-- The 100 most recently synced successful deliveries (DuckDB).
select cast(row_number() over (order by synced_at desc, event_time desc, insert_id) as integer) as rank,
       insert_id, event_name, distinct_id, event_time, synced_at
from sync_log where sync_status = 'success'
order by synced_at desc, event_time desc, insert_id
limit 100
