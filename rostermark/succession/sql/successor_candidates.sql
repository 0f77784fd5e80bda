SELECT employee_id,
       row_number() OVER (PARTITION BY employee_id ORDER BY shared_skills DESC, candidate_id)::INTEGER AS rank,
       candidate_id, shared_skills
FROM {{candidate_overlaps}}
QUALIFY rank <= 3
