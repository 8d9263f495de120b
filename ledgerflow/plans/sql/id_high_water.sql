-- Largest numeric suffix of well-formed IDs, with defaults (DuckDB).
select 'customers' as entity, coalesce(max(cast(substr(payload ->> 'customer_id', 2) as bigint)), 0) as high_water
from raw_customers where regexp_full_match(payload ->> 'customer_id', 'C[0-9]{5}')
union all
select 'accounts', coalesce(max(cast(substr(payload ->> 'account_id', 2) as bigint)), 900000)
from raw_accounts where regexp_full_match(payload ->> 'account_id', 'A[0-9]{6}')
union all
select 'merchants', coalesce(max(cast(substr(payload ->> 'merchant_id', 2) as bigint)), 0)
from raw_merchants where regexp_full_match(payload ->> 'merchant_id', 'M[0-9]{6}')
