-- Remote against office postings by the remote flag alone.
SELECT CASE WHEN remote THEN 'remote work' WHEN NOT remote THEN 'office work' END AS work_location,
       count(*) AS num_of_job
FROM IDENTIFIER(:jobs_table)
GROUP BY 1
