SELECT soc_code, soc_title, category, region,
       trunc(coalesce(base_salary, 40000) * coalesce(pay_multiplier, 1))::BIGINT AS median_salary,
       trunc(median_salary * 1.12)::BIGINT AS mean_salary,
       round(median_salary * 100 / 1950) / 100 AS hourly_median
FROM {{specialist_cells}}
