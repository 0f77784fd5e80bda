SELECT country, category, count(employee_id) AS employee_count, nullif(count(job_id), 0) AS market_vacancy_count,
       avg(salary) AS avg_salary_internal, avg(median_salary) AS avg_salary_benchmark,
       avg(salary) - avg(median_salary) AS salary_gap,
       coalesce(salary_gap / nullif(avg(median_salary), 0), 0) AS salary_gap_ratio,
       coalesce(avg(retiring), 0) AS retirement_risk_ratio, coalesce(avg(uncovered), 0) AS succession_gap_ratio
FROM {{star_rows}} JOIN {{build_region_dimension}} USING (region)
WHERE region <> 'United Kingdom' AND category IS NOT NULL
GROUP BY country, category
