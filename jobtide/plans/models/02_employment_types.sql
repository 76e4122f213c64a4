-- Postings per employment type, null being one group.
SELECT employment_type, count(*) AS num_of_job
FROM IDENTIFIER(:jobs_table)
GROUP BY employment_type
