-- Every occurrence of one to three consecutive tokens in a job description.
WITH tokenised AS (
    SELECT jd_id, soc_code, regexp_extract_all(lower(description_text), '[\p{L}\p{N}_]{2,}') AS words,
           unnest([1, 2, 3]) AS word_count
    FROM job_descriptions
)
SELECT jd_id, soc_code, word_count,
       unnest([concat_ws(' ', words[i], if(word_count > 1, words[i + 1], NULL), if(word_count > 2, words[i + 2], NULL))
               FOR i IN range(1, len(words) - word_count + 2)]) AS phrase
FROM tokenised
