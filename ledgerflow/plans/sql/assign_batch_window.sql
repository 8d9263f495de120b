-- Each staged product event in its 20-minute UTC slot (DuckDB).
with s as (
    select event_id, event_timestamp,
           to_timestamp(floor(epoch(event_timestamp) / 1200) * 1200) as window_start
    from stg_product_events where event_timestamp is not null
)
select event_id, event_timestamp, cast(timezone('UTC', window_start) as date) as dt,
       strftime(timezone('UTC', window_start), '%Y%m%d_%H%M') as batch_id, window_start,
       window_start + interval 20 minute - interval 1 second as window_end
from s
