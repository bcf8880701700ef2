select run_timestamp, account_id, _income as risk_adjusted_income, capital_charge, raroc
from {{loan_values}}
