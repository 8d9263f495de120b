-- Customer history view (DuckDB).
select customer_id, kyc_status, customer_segment, risk_segment, valid_from, valid_to,
       valid_to is null as is_current
from snapshot_customers
