SELECT job_id, pay, period_start, weekly_pay, pay / (52 * weekly_pay) AS wage_multiple
FROM (SELECT * FROM {{current_adverts}} WHERE posted_on IS NOT NULL AND pay IS NOT NULL)
ASOF LEFT JOIN {{regional_wage_index}} ON region = geography AND posted_on >= period_start
