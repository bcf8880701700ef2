-- The snapshot formulas. Names with a leading underscore are intermediate results.
select
    *,
    account_balance / nullif(market_value, 0) as _lvr,
    if(table_name = 'business_loans' and _lvr > 0.8, 0.8, _lvr) as lvr,
    if(interest_rate >= -100, pow(1 + interest_rate / 100, 1 / 12) - 1, null) as monthly_rate,
    pow(1 + monthly_rate, round((date_of_maturity - date_of_portfolio) / 30)) as _growth,
    abs(account_balance) * monthly_rate * _growth / nullif(_growth - 1, 0) as _annuity,
    case amortization_type
        when 'P&I' then if(isfinite(_annuity), _annuity, null)
        when 'InterestOnly' then abs(account_balance) * monthly_rate
        else 0
    end as monthly_repayment,
    account_balance * (interest_rate / 100) * (coalesce(date_of_portfolio - date_of_settlement, 0) / 365) as interest_accrued,
    if(account_balance <= 0 or interest_accrued < 0, 0, interest_accrued) as exposure_at_default,
    1 - case when credit_score < 10 then 10 when credit_score > 990 then 990 else credit_score end / 1000 as pd,
    0.25 + 0.15 * (least(greatest(lvr, 0), 1.5) - 0.6) - if(lvr > 0.80005, 0.05, 0)
        + 0.2 * least(greatest(arrears_amount / nullif(market_value, 0), 0), 1) as lgd,
    if(arrears_days > 0, least(arrears_days // 30 + 1, 3), 0) as stage_of_ecl,
    pd * lgd * coalesce(exposure_at_default, 0) as expected_credit_loss,
    if(arrears_days > 0, expected_credit_loss, 0) as past_due_ecl,
    (lvr < 0 or lvr > 1.5) is not true as is_valid
from {{accounts_with_feeds}}
