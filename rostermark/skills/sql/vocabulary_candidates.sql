SELECT phrase, word_count, count(DISTINCT jd_id) AS document_count, count(*) AS occurrence_count,
       count(DISTINCT soc_code) AS occupation_count
FROM {{description_phrases}}
WHERE phrase NOT IN (SELECT term FROM skill_terms)
GROUP BY phrase, word_count
HAVING document_count >= 3 AND 5 * document_count <= (SELECT count(*) FROM job_descriptions)
