WITH figures AS (
    SELECT region,
           (SELECT nullif(count(*), 0) FROM job_postings t WHERE t.region = r.region) AS market_vacancy_count,
           (SELECT count(*) FROM employees t WHERE t.region = r.region) AS employee_count,
           (SELECT avg(salary) FROM employees t WHERE t.region = r.region) AS avg_salary_internal,
           (SELECT avg(median_salary) FROM salary_benchmarks t WHERE t.region = r.region) AS avg_salary_benchmark
    FROM region_factors r
)
SELECT *, avg_salary_internal - avg_salary_benchmark AS salary_gap,
       coalesce(salary_gap / nullif(avg_salary_benchmark, 0), 0) AS salary_gap_ratio
FROM figures
