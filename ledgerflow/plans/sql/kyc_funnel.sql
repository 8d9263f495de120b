-- Per KYC application: minutes to review and status flags (DuckDB).
select kyc_application_id, customer_id, submitted_at, reviewed_at, kyc_status, kyc_level,
       risk_score,
       (epoch_us(reviewed_at) - epoch_us(submitted_at)) / 60000000.0 as time_to_review_minutes,
       kyc_status = 'approved' as is_approved,
       kyc_status = 'rejected' as is_rejected,
       kyc_status = 'pending' as is_pending,
       kyc_status = 'manual_review' as is_manual_review,
       kyc_status = 'expired' as is_expired
from stg_kyc_applications
