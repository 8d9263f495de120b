-- Each event with the one right after it in its session, counted (DuckDB).
with steps as (
    select customer_id, session_id, event_name,
           lead(event_name) over (partition by customer_id, session_id
                                  order by event_timestamp, event_id) as next_event_name
    from stg_product_events
    where event_timestamp is not null and event_name is not null and session_id <> ''
)
select event_name, next_event_name, count(*) as transitions,
       count(distinct (customer_id, session_id)) as session_count,
       count(*) / sum(count(*)) over (partition by event_name) as share
from steps
group by event_name, next_event_name
