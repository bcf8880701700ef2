select
    *,
    greatest(exposure_at_default, 0) as ead_on,
    greatest(off_bal_amount, 0) * credit_conversion_factor as ead_off,
    coalesce(risk_weight, 0.5) as weight
from {{master_accounts}}
