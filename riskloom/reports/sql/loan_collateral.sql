select run_timestamp, account_id, lvr, lvr_rwa, lmi_flag, lvr_band, exposure_group, portfolio_segment, industry_sector
from {{loan_values}}
