-- By signup date and channel: independent step counts and activation rate (DuckDB).
select signup_date, signup_channel,
       count(*) as customers_signed_up,
       count(*) filter (where has_kyc) as kyc_submitted,
       count(*) filter (where is_kyc_approved) as kyc_approved,
       count(*) filter (where has_account) as accounts_opened,
       count(*) filter (where has_completed_transaction) as activated_customers,
       (count(*) filter (where has_completed_transaction))::double / count(*) as activation_rate
from customer_activation
group by 1, 2
