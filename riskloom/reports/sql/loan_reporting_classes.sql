select
    run_timestamp, account_id, arrears_bucket, dpd_lag, dpd_flag, defaulted_exposure_class,
    utilisation_bucket, ead_utilisation, exposure_density, funding_source
from {{loan_values}}
