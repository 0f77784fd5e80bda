WITH lowered AS (
    SELECT *, translate(skills, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS listed FROM employees
)
SELECT soc_code, job_title, count(*) AS total_staff,
       count(*) FILTER (contains(listed, 'python')) AS has_python,
       count(*) FILTER (contains(listed, 'react')) AS has_react,
       count(*) FILTER (contains(listed, 'scada')) AS has_scada,
       count(*) FILTER (contains(listed, 'nmc pin')) AS has_nmc_pin,
       count(*) FILTER (contains(listed, 'aws')) AS has_aws,
       count(*) FILTER (contains(listed, 'autocad')) AS has_autocad
FROM lowered
GROUP BY ALL
