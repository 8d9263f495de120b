-- Lookup dimensions split out of the code list (DuckDB).
select distinct lookup, code, label,
       case when lookup = 'account_sub_type' then parent_code end as parent_code,
       case when lookup in ('account_type', 'account_sub_type', 'transaction_type', 'signup_channel') then group_code end as group_code,
       case when lookup = 'plan_tier' then rank end as rank,
       case when lookup in ('plan_tier', 'signup_channel') then is_paid end as is_paid,
       case when lookup = 'transaction_status' then is_success end as is_success,
       case when lookup in ('transaction_status', 'kyc_status') then is_terminal end as is_terminal,
       case when lookup = 'kyc_status' then is_approved end as is_approved
from reference_codes
