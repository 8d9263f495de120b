-- Account reporting view (DuckDB).
select account_id, customer_id, account_type_label, account_sub_type_label, plan_tier_label,
       is_paid_tier, current_balance, latest_kyc_status, risk_segment
from account_enriched
