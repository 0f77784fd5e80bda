-- Each figure is one division of whole numbers, so a tie is exactly .5 when it is rounded.
SELECT soc_code, job_title, taxonomy.category, region, employee_count,
       round(total / n)::BIGINT AS avg_internal_salary,
       median_salary AS benchmark_median_salary,
       round((total - n * median_salary) / n)::BIGINT AS salary_difference,
       round(1000 * (total - n * median_salary) / nullif(n * median_salary, 0)) / 10 AS salary_gap_percentage
FROM {{benchmarked_role_pay}} JOIN {{build_soc_taxonomy}} AS taxonomy USING (soc_code)
