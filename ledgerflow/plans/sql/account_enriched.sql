-- Accounts with code-list labels and the owner's profile (DuckDB).
with codes as (select distinct lookup, code, label, parent_code, group_code, rank, is_paid
               from reference_codes)
select a.account_id, a.customer_id, a.account_type, t.label as account_type_label,
       t.group_code as account_type_group, a.account_sub_type,
       s.label as account_sub_type_label, s.group_code as account_sub_type_group, a.plan_tier,
       p.label as plan_tier_label, p.rank as plan_tier_rank, p.is_paid as is_paid_tier,
       a.currency, a.account_status, a.opened_at, a.closed_at, a.initial_balance,
       a.current_balance, pr.signup_channel, pr.customer_segment, pr.latest_kyc_status,
       pr.risk_segment
from stg_accounts a
left join codes t on t.lookup = 'account_type' and t.code = a.account_type
left join codes s on s.lookup = 'account_sub_type' and s.code = a.account_sub_type
                 and s.parent_code = a.account_type
left join codes p on p.lookup = 'plan_tier' and p.code = a.plan_tier
left join customer_profile pr on pr.customer_id = a.customer_id
