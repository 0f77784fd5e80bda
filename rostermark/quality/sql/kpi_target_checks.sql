WITH developers AS (
    SELECT count(*) AS staff_count, sum(salary) AS total,
           count(salary) * (SELECT median_salary FROM salary_benchmarks
                            WHERE soc_code = '2136' AND region = 'London') AS total_at_median
    FROM employees WHERE job_title = 'Software Developer' AND region = 'London'
), engineers AS (
    SELECT count(*) AS staff_count, count(*) FILTER (age >= 50 AND succession_readiness = 'No Successor') AS uncovered
    FROM employees WHERE job_title = 'Battery Design Engineer'
)
SELECT 'developer_london_gap' AS check_name, staff_count,
       100 * (total - total_at_median) / nullif(total_at_median, 0) AS observed,
       coalesce(observed > -28.3 AND observed < -24.3, false) AS passed
FROM developers
UNION ALL
SELECT 'battery_succession_gap', staff_count, uncovered, uncovered >= 5 FROM engineers
