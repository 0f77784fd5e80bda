SELECT employee_id, copies,
       concat_ws(';',
           if(length(employee_id) BETWEEN 1 AND 10, NULL, 'employee_id'),
           if(length(name) BETWEEN 1 AND 100, NULL, 'name'),
           if(age BETWEEN -999 AND 999, NULL, 'age'),
           if(length(department) BETWEEN 1 AND 50, NULL, 'department'),
           if(length(job_title) BETWEEN 1 AND 100, NULL, 'job_title'),
           if(salary BETWEEN -9999999999 AND 9999999999, NULL, 'salary'),
           if(length(region) BETWEEN 1 AND 50, NULL, 'region'),
           if(length(soc_code) BETWEEN 1 AND 10 AND soc_title IS NOT NULL, NULL, 'soc_code'),
           if(length(skills) > 500, 'skills', NULL),
           if(tenure_years IS NULL, 'tenure_years', NULL),
           if(performance_rating NOT BETWEEN -9 AND 9, 'performance_rating', NULL),
           if(length(retirement_risk) > 10, 'retirement_risk', NULL),
           if(length(succession_readiness) > 50, 'succession_readiness', NULL)) AS violations,
       violations = '' AS accepted
FROM (SELECT *, count(*) AS copies FROM employees GROUP BY ALL) LEFT JOIN occupations USING (soc_code)
