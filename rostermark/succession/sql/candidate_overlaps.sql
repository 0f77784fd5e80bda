-- By brute force: every employee who lacks a successor with each of their candidates.
WITH held AS (SELECT *, unnest(skill_set) AS skill FROM {{distinct_staff}})
SELECT older.employee_id, younger.employee_id AS candidate_id, count(*)::INTEGER AS shared_skills
FROM held older JOIN held younger USING (soc_code, region, skill)
WHERE older.age >= 50 AND older.succession_readiness = 'No Successor' AND younger.age < 50
GROUP BY ALL
