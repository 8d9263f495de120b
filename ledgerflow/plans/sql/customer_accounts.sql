-- One row per account with its customer's status, country and creation time (DuckDB).
select a.account_id, a.customer_id, a.account_type, a.account_sub_type, a.plan_tier,
       a.account_status, a.currency, a.current_balance, a.opened_at,
       c.kyc_status as customer_status, c.country, c.created_at as customer_created_at
from stg_accounts a left join stg_customers c on c.customer_id = a.customer_id
