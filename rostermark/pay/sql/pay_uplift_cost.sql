SELECT soc_code, job_title, region, count(*) AS staff_count, sum(salary)::BIGINT AS payroll,
       sum(salary * 0.12)::DECIMAL(22, 2) AS cost_12_pct,
       sum(salary * 0.15)::DECIMAL(22, 2) AS cost_15_pct,
       count(*) FILTER (salary < median_salary) AS below_median,
       coalesce(sum(median_salary - salary) FILTER (salary < median_salary), 0)::BIGINT AS parity_cost,
       count(*) FILTER (salary * 1.15 < median_salary) AS still_below_after_15
FROM {{distinct_staff}} JOIN salary_benchmarks USING (soc_code, region)
WHERE salary > 0 AND median_salary > 0
GROUP BY ALL
