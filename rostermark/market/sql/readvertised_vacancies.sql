WITH posts AS (
    SELECT job_id, employer, lower(trim(title, ' ')) AS post_title, region, posted_on
    FROM {{current_adverts}}
    WHERE employer IS NOT NULL AND post_title <> '' AND region <> '' AND posted_on IS NOT NULL
), marked AS (
    SELECT *, CASE WHEN posted_on - lag(posted_on) OVER timeline <= 30 THEN NULL ELSE posted_on END AS opens_run
    FROM posts
    WINDOW timeline AS (PARTITION BY employer, post_title, region ORDER BY posted_on, job_id)
)
SELECT employer, post_title, region, first_date, max(posted_on) AS last_date, count(*) AS advert_count
FROM (SELECT *, max(opens_run) OVER (PARTITION BY employer, post_title, region ORDER BY posted_on) AS first_date
      FROM marked)
GROUP BY ALL
HAVING count(*) > 1
