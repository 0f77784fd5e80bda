SELECT soc_code, soc_title, coalesce(any_value(descriptions), 0) AS description_count,
       coalesce(string_agg(DISTINCT display_name, ';' ORDER BY display_name), '') AS required_skills,
       count(DISTINCT display_name) AS required_skills_count
FROM occupations
LEFT JOIN (SELECT soc_code, count(*) AS descriptions FROM job_descriptions GROUP BY ALL) USING (soc_code)
LEFT JOIN {{required_terms}} USING (soc_code)
GROUP BY ALL
