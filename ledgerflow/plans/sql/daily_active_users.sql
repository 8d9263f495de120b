-- By date and platform over the user-day table (DuckDB).
select activity_date, platform,
       count(*) as active_users,
       sum(event_count)::bigint as total_events,
       sum(session_count)::bigint as total_sessions,
       count(*) filter (where used_investment_feature) as investment_users,
       count(*) filter (where used_card_feature) as card_users,
       count(*) filter (where used_transfer_feature) as transfer_users
from daily_user_activity
group by 1, 2
