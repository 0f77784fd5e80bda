WITH counts AS (
    SELECT jd_id, term_id, term, count(*) AS term_count
    FROM {{description_phrases}} JOIN skill_terms ON phrase = term
    GROUP BY ALL
), weights AS (
    SELECT *, term_count * (1 + ln((SELECT 1 + count(*) FROM job_descriptions)
                                   / (1 + count(*) OVER (PARTITION BY term)))) AS weight
    FROM counts
), scores AS (
    SELECT *, weight / sqrt(sum(weight * weight) OVER (PARTITION BY jd_id)) AS score FROM weights
)
SELECT jd_id, term, term_count, score,
       row_number() OVER (PARTITION BY jd_id ORDER BY round(score, 4) DESC, term_id)::INTEGER AS term_rank
FROM scores
