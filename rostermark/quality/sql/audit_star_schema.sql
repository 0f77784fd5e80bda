WITH codes AS (SELECT soc_code FROM occupations WHERE soc_code <> ''),
regions AS (SELECT region FROM region_factors WHERE region <> ''),
findings (table_name, check_name, offending_value) AS (
    SELECT 'fact_employees', 'row_count', count(*)::VARCHAR FROM employees HAVING count(*) NOT BETWEEN 700 AND 900
    UNION ALL SELECT 'fact_employees', 'departments_present', * FROM (
        SELECT unnest(['Digital Services', 'Green Energy Projects', 'Clinical Operations', 'Corporate Services'])
        EXCEPT SELECT department FROM employees
    )
    UNION ALL SELECT 'fact_employees', 'employee_id_not_null', NULL FROM employees WHERE coalesce(employee_id, '') = ''
    UNION ALL SELECT 'fact_employees', 'age_range', age::VARCHAR FROM employees
              WHERE (age BETWEEN 18 AND 67) IS NOT TRUE
    UNION ALL SELECT 'fact_employees', 'salary_positive', salary::VARCHAR FROM employees WHERE (salary > 0) IS NOT TRUE
    UNION ALL SELECT 'fact_employees', 'retirement_risk_valid', retirement_risk FROM employees
              WHERE (retirement_risk IN ('Low', 'Medium', 'High')) IS NOT TRUE
    UNION ALL SELECT 'fact_employees', 'succession_readiness_valid', succession_readiness FROM employees
              WHERE (succession_readiness IN (
                  'Not Applicable', 'No Successor', 'Ready Now', 'Ready 1-2 Years', 'Ready 3+ Years'
              )) IS NOT TRUE
    UNION ALL SELECT 'fact_employees', 'soc_code_known', soc_code FROM employees ANTI JOIN codes USING (soc_code)
    UNION ALL SELECT 'fact_market_vacancies', check_name, if(check_name = 'has_rows', '0', NULL)
              FROM {{quality_postings}} WHERE NOT passed AND check_name NOT LIKE '%known'
    UNION ALL SELECT 'fact_market_vacancies', 'soc_code_known', soc_code
              FROM job_postings ANTI JOIN codes USING (soc_code)
    UNION ALL SELECT 'fact_market_vacancies', 'region_known', region FROM job_postings ANTI JOIN regions USING (region)
    UNION ALL SELECT 'dim_salary_benchmark', 'median_not_null', NULL FROM salary_benchmarks WHERE median_salary IS NULL
    UNION ALL SELECT 'dim_salary_benchmark', 'median_positive', median_salary::VARCHAR FROM salary_benchmarks
              WHERE (median_salary > 0) IS NOT TRUE
    UNION ALL SELECT 'dim_salary_benchmark', 'hourly_positive', hourly_median::VARCHAR FROM salary_benchmarks
              WHERE (hourly_median > 0) IS NOT TRUE
    UNION ALL SELECT 'dim_labor_supply', 'employed_not_null', NULL FROM labour_supply WHERE employed_count IS NULL
    UNION ALL SELECT 'dim_labor_supply', 'employed_positive', employed_count::VARCHAR FROM labour_supply
              WHERE (employed_count > 0) IS NOT TRUE
    UNION ALL SELECT 'dim_regions', 'national_region_present', * FROM (SELECT 'United Kingdom' EXCEPT FROM regions)
    UNION ALL SELECT 'dim_regions', 'region_count', count(*)::VARCHAR FROM region_factors HAVING count(*) < 9
)
SELECT table_name, check_name, nullif(offending_value, '') AS offending_value, count(*) AS failing_count
FROM findings
GROUP BY ALL
