-- Per export event name: count, first and last time (DuckDB).
select event_name, count(*) as events, min(event_time) as first_event_time,
       max(event_time) as last_event_time
from events_export group by 1
