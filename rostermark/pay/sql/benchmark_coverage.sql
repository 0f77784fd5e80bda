WITH judged AS (
    SELECT department, salary,
           CASE WHEN NOT EXISTS (FROM occupations o WHERE o.soc_code = e.soc_code) THEN 'unknown_occupation'
                WHEN e.soc_code NOT IN (SELECT soc_code FROM salary_benchmarks) THEN 'occupation_not_benchmarked'
                WHEN b.region IS NULL THEN 'region_not_benchmarked'
                WHEN coalesce(median_salary, 0) = 0 THEN 'no_median'
                ELSE 'covered' END AS status
    FROM employees e LEFT JOIN salary_benchmarks b USING (soc_code, region)
)
SELECT department, status, count(*) AS employee_count, coalesce(sum(salary), 0)::BIGINT AS payroll
FROM judged
GROUP BY ALL
