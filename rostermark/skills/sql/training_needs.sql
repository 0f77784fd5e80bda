SELECT *, rank() OVER (PARTITION BY department ORDER BY staff_missing DESC)::INTEGER AS priority
FROM (SELECT department, term AS skill, count(*) AS staff_requiring,
             count(*) FILTER (NOT list_contains(skill_set, term)) AS staff_missing
      FROM {{distinct_staff}} JOIN {{required_terms}} USING (soc_code)
      GROUP BY ALL)
