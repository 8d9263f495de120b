-- By submission date, status and level (DuckDB).
select cast(timezone('UTC', submitted_at) as date) as submitted_date, kyc_status, kyc_level,
       count(*) as application_count,
       sum(risk_score)::double / nullif(count(risk_score), 0) as avg_risk_score,
       count(*) filter (where is_approved) as approved_count,
       count(*) filter (where is_rejected) as rejected_count,
       count(*) filter (where is_manual_review) as manual_review_count,
       count(*) filter (where is_pending) as pending_count,
       (count(*) filter (where is_approved))::double / count(*) as approval_rate,
       (count(*) filter (where is_manual_review))::double / count(*) as manual_review_rate
from kyc_funnel
group by 1, 2, 3
