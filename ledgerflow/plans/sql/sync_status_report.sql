-- Ledger rows since 2026-06-01 by status and event name, with per-status totals (DuckDB).
with l as (select * from sync_log where synced_at >= TIMESTAMP '2026-06-01 00:00:00')
select sync_status, event_name, count(*) as rows, min(event_time) as first_event_time,
       max(event_time) as last_event_time
from l group by 1, 2
union all
select sync_status, null, count(*), min(event_time), max(event_time)
from l group by 1
