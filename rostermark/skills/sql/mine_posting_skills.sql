WITH texts AS (
    SELECT job_id, skill_set,
           ' ' || array_to_string(regexp_extract_all(lower(description), '[\p{L}\p{N}_]{2,}'), ' ') || ' ' AS spaced
    FROM {{current_adverts}}
)
SELECT job_id, coalesce(string_agg(term, ';' ORDER BY term_id), '') AS mined_skills,
       count(term)::INTEGER AS mined_count,
       count(term) FILTER (NOT list_contains(skill_set, term))::INTEGER AS unlisted_count
FROM texts
LEFT JOIN (SELECT *, ' ' || term || ' ' AS needle FROM skill_terms WHERE len(string_split(term, ' ')) <= 3)
       ON contains(spaced, needle)
GROUP BY job_id
