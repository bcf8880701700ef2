select * exclude (
    _stressed, _net, _used, _rank, table_name, is_loan, stress_deposit_frequency,
    offset_flag, linked_deposit_account, linked_deposit_balance, market_value, collateral_category, amortization_type,
    date_of_settlement, date_of_maturity, arrears_amount, arrears_days, account_provision,
    debt_service_ratio, dev_cost_ratio, annual_review_date, rating_date, insurance_expiry_date
)
from {{deposit_values}}
