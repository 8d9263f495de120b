-- Objects, empty objects and bytes per first path segment and in total (DuckDB).
select split_part(object_key, '/', 1) as entity, count(*) as objects,
       count(*) filter (where size_bytes = 0) as empty_objects,
       coalesce(sum(size_bytes), 0)::bigint as bytes
from landing_objects group by 1
union all
select 'total', count(*), count(*) filter (where size_bytes = 0), coalesce(sum(size_bytes), 0)::bigint
from landing_objects
