-- Every posting row with the day it was posted and the UTC day it was fetched.
SELECT *,
       CASE WHEN regexp_full_match(left(created, 10), '\d{4}-\d{2}-\d{2}') AND left(created, 4) <> '0000'
            THEN try_cast(left(created, 10) AS DATE) END AS posted_on,
       (fetched_at AT TIME ZONE 'UTC')::DATE AS fetch_day
FROM job_postings
