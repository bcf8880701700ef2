select
    run_timestamp, account_id, days_since_origination, days_since_settlement, days_until_maturity,
    relationship_length_years, day_of_month, vintage, term, seasoning_months, tenor_years,
    liquidity_bucket, stable_funding_flag
from {{account_values}}
