WITH compared AS (
    SELECT *, [trim(piece, ' ') FOR piece IN string_split(coalesce(skills, ''), ';')] AS held
    FROM {{distinct_staff}}
    JOIN (SELECT soc_code, list_sort(list(DISTINCT display_name)) AS needed FROM {{required_terms}} GROUP BY ALL)
         USING (soc_code)
), gaps AS (
    SELECT *, [skill FOR skill IN needed IF NOT list_contains(held, skill)] AS lacking FROM compared
)
SELECT employee_id, name AS employee_name, job_title, department,
       len(needed) AS required_skills_count, len(needed) - len(lacking) AS matched_skills_count,
       round(1000 * matched_skills_count / required_skills_count) / 10 AS skills_match_pct,
       if(len(lacking) = 0, 'None (100% Match)', array_to_string(lacking, '; ')) AS missing_skills
FROM gaps
