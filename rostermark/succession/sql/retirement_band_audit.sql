SELECT *, coalesce(recorded_band = derived_band, false) AS agrees
FROM (SELECT department, retirement_risk AS recorded_band,
             CASE WHEN age < 50 THEN 'Low' WHEN age < 58 THEN 'Medium' WHEN age >= 58 THEN 'High' END AS derived_band,
             count(DISTINCT employee_id) AS employee_count
      FROM employees
      GROUP BY ALL)
