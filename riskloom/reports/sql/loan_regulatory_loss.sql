select
    run_timestamp, account_id, regulatory_pd, regulatory_lgd, regulatory_asset_class, exposure_class,
    basel_expected_loss, risk_grade, risk_class
from {{loan_values}}
