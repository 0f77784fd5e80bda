SELECT jd_id, job_title, soc_code,
       coalesce(string_agg(display_name, ';' ORDER BY term_rank), '') AS extracted_skills,
       count(term)::INTEGER AS skills_count
FROM job_descriptions
LEFT JOIN {{skill_tfidf_weights}} USING (jd_id)
LEFT JOIN {{skill_display_names}} USING (term)
GROUP BY ALL
