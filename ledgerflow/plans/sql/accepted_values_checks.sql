-- Staged rows whose risk tier, event name or KYC level is outside its list (DuckDB).
select 'stg_merchants.risk_tier' as check_name, merchant_id as row_key, risk_tier as bad_value
from stg_merchants where risk_tier is not null and risk_tier not in ('low', 'medium', 'high')
union all
select 'stg_product_events.event_name', event_id, event_name from stg_product_events
where event_name is not null and event_name not in ('app_opened', 'signup_started',
    'signup_completed', 'kyc_started', 'kyc_submitted', 'kyc_status_viewed', 'account_created',
    'deposit_started', 'deposit_completed', 'transfer_started', 'transfer_completed',
    'investment_tab_viewed', 'crypto_buy_clicked', 'card_screen_viewed')
union all
select 'stg_kyc_applications.kyc_level', kyc_application_id, kyc_level from stg_kyc_applications
where kyc_level is not null and kyc_level not in ('basic', 'standard', 'enhanced')
