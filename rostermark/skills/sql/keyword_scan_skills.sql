-- Word boundaries are marked in text and term alike; a term is found if it occurs with a mark at both ends.
WITH texts AS (
    SELECT *, regexp_replace(lower(description_text), '[\p{L}\p{N}_]+', chr(1) || '\0' || chr(1), 'g') AS marked
    FROM job_descriptions
), terms AS (
    SELECT *, chr(1) || trim(regexp_replace(term, '[\p{L}\p{N}_]+', chr(1) || '\0' || chr(1), 'g'), chr(1))
              || chr(1) AS needle
    FROM {{skill_display_names}}
)
SELECT jd_id, job_title, soc_code,
       coalesce(string_agg(display_name, ';' ORDER BY term_id), '') AS extracted_skills,
       count(term)::INTEGER AS skills_count
FROM texts LEFT JOIN terms ON contains(marked, needle)
GROUP BY ALL
