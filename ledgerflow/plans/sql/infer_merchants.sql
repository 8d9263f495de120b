-- Merchants inferred from their last-loaded transaction (DuckDB).
with v as (
    select nullif(payload ->> 'merchant_id', '') as merchant_id,
           lower(nullif(payload ->> 'merchant_category', '')) as merchant_category,
           row_number() over (partition by nullif(payload ->> 'merchant_id', '')
               order by loaded_at desc nulls last, dt desc nulls last, batch_id desc nulls last,
                        raw_record_hash asc) as rn
    from raw_transactions
)
select merchant_id, 'raw_mer_' || md5(merchant_id) as raw_merchant_id,
       'Unknown Merchant ' || merchant_id as merchant_name,
       coalesce(merchant_category, 'unknown') as merchant_category,
       'low' as risk_tier, false as is_high_risk
from v where rn = 1 and merchant_id is not null
