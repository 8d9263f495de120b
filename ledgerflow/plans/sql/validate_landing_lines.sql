-- Every non-blank on-layout landing line with its rejection reason (DuckDB).
with l as (
    select object_key, line_number, line,
           regexp_extract(object_key, '^(customers|accounts|merchants|transactions|product_events|kyc_applications)/dt=[0-9]{4}-[0-9]{2}-[0-9]{2}/batch_id=[0-9]{8}_[0-9]{4}/([a-z_]+)\.jsonl$', 1) as entity,
           regexp_extract(object_key, '/([a-z_]+)\.jsonl$', 1) as file_entity
    from landing_lines
),
k as (
    select *, case entity when 'customers' then 'customer_id' when 'accounts' then 'account_id'
                          when 'merchants' then 'merchant_id' when 'transactions' then 'transaction_id'
                          when 'product_events' then 'event_id'
                          else 'kyc_application_id' end as id_field
    from l
    where entity <> '' and entity = file_entity and not regexp_full_match(line, '\s*')
)
select entity, object_key, line_number,
       case when not coalesce(json_valid(line), false) or json_type(line) <> 'OBJECT' then 'invalid_json'
            when coalesce(json_type(line, '$.' || id_field), 'NULL') <> 'VARCHAR'
                 or (line ->> ('$.' || id_field)) = '' then 'missing_id' end as reason
from k
