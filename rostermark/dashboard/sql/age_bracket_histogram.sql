SELECT CASE WHEN age < 20 THEN '<20' WHEN age < 30 THEN '20-29' WHEN age < 40 THEN '30-39'
            WHEN age < 50 THEN '40-49' WHEN age < 60 THEN '50-59' WHEN age >= 60 THEN '60+'
            ELSE 'Unknown' END AS age_bracket,
       count(*) AS employee_count
FROM employees
GROUP BY ALL
