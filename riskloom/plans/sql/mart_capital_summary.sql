select
    run_timestamp, date_of_portfolio, account_id, customer_id, account_type,
    exposure_group, exposure_at_default, exposure_class, exposure_sub_class,
    risk_weight, on_bal_rwa, off_bal_rwa, total_rwa, capital_charge, capital_buffer_impact,
    regulatory_pd, regulatory_lgd, basel_expected_loss, regulatory_asset_class, asset_class_advanced, lvr_source,
    stress_adjusted_pd, stress_adjusted_lgd, stress_loss_estimate, stress_scenario_flag,
    risk_grade, risk_class, geographic_region, vintage
from {{master_accounts}}
