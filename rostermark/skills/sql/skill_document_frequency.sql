SELECT term, count(DISTINCT jd_id) AS document_count, count(jd_id) AS occurrence_count,
       1 + ln((SELECT 1 + count(*) FROM job_descriptions) / (1 + count(DISTINCT jd_id))) AS idf,
       regexp_full_match(term, '[\p{L}\p{N}_]{2,}( [\p{L}\p{N}_]{2,}){0,2}') AND term = lower(term) AS matchable
FROM skill_terms LEFT JOIN {{description_phrases}} ON phrase = term
GROUP BY term
