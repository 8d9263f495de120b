-- Transaction history view (DuckDB).
select transaction_id, status, amount, fee_amount, failure_reason, valid_from, valid_to,
       valid_to is null as is_current
from snapshot_transactions
