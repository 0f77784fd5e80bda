WITH failures AS (
    SELECT (count(*) NOT BETWEEN 700 AND 900)::BIGINT AS row_count,
           4 - count(DISTINCT department) FILTER (department IN (
               'Digital Services', 'Green Energy Projects', 'Clinical Operations', 'Corporate Services'
           )) AS departments_present,
           count(*) - count(employee_id) AS employee_id_not_null,
           count(*) - count(*) FILTER (age BETWEEN 18 AND 67) AS age_range,
           count(*) - count(*) FILTER (salary > 0) AS salary_positive,
           count(*) - count(*) FILTER (retirement_risk IN ('Low', 'Medium', 'High')) AS retirement_risk_valid,
           count(*) - count(*) FILTER (succession_readiness IN (
               'Not Applicable', 'No Successor', 'Ready Now', 'Ready 1-2 Years', 'Ready 3+ Years'
           )) AS succession_readiness_valid,
           count(*) - count(soc_title) AS soc_code_known
    FROM employees LEFT JOIN occupations USING (soc_code)
)
SELECT *, failing_count = 0 AS passed FROM (UNPIVOT failures ON COLUMNS(*) INTO NAME check_name VALUE failing_count)
