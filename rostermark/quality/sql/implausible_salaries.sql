WITH compared AS (
    SELECT employee_id, soc_code, salary,
           median(salary::DOUBLE) FILTER (salary > 0 AND soc_code IS NOT NULL)
               OVER (PARTITION BY soc_code) AS occupation_median
    FROM {{distinct_staff}}
)
SELECT *, CASE WHEN salary <= 0 THEN 'not_positive' WHEN 4 * salary < occupation_median THEN 'too_low'
               WHEN salary > 4 * occupation_median THEN 'too_high' END AS reason
FROM compared
WHERE reason IS NOT NULL
