SELECT category, count(employee_id) AS employee_count,
       count(employee_id) / (SELECT greatest(count(*), 1) FROM employees) AS headcount_ratio
FROM employees FULL JOIN {{build_soc_taxonomy}} USING (soc_code)
GROUP BY category
