SELECT soc_code, job_title, category, region, employee_count,
       round(total / n)::BIGINT AS avg_internal_salary,
       median_salary AS benchmark_median_salary,
       avg_internal_salary - median_salary AS salary_difference,
       round(1000 * salary_difference / nullif(median_salary, 0)) / 10 AS salary_gap_percentage
FROM {{benchmarked_role_pay}}
