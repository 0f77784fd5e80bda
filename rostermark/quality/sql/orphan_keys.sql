WITH used AS (
    SELECT 'employees' AS table_name, soc_code, region FROM employees
    UNION ALL SELECT 'job_postings', soc_code, region FROM job_postings
    UNION ALL SELECT 'salary_benchmarks', soc_code, region FROM salary_benchmarks
    UNION ALL SELECT 'labour_supply', soc_code, region FROM labour_supply
)
SELECT table_name, 'soc_code' AS column_name, soc_code AS orphan_value, count(*) AS row_count
FROM used ANTI JOIN occupations USING (soc_code) GROUP BY ALL
UNION ALL
SELECT table_name, 'region', region, count(*) FROM used ANTI JOIN region_factors USING (region) GROUP BY ALL
