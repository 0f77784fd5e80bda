SELECT row_number() OVER (ORDER BY skills_count DESC, jd_id)::INTEGER AS rank,
       jd_id, soc_code, job_title, skills_count, extracted_skills
FROM {{extract_role_skills}}
QUALIFY rank <= 3
