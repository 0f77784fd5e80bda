SELECT row_number() OVER (ORDER BY count(*) DESC, job_title NULLS LAST)::INTEGER AS rank,
       job_title, count(*) AS no_successor_count
FROM {{flagged_staff}}
WHERE uncovered = 1
GROUP BY job_title
QUALIFY rank <= 10
