SELECT employee_id, soc_code, skill, held.skill IS NOT NULL AS has_skill
FROM {{distinct_staff}}
JOIN (SELECT DISTINCT soc_code, display_name AS skill FROM {{required_terms}}) USING (soc_code)
LEFT JOIN {{employee_skill_pairs}} AS held USING (employee_id, skill)
