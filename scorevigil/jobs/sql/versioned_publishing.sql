SELECT 'after_stop' AS reading, * FROM $monitoring_job
UNION ALL
SELECT 'current', * FROM $monitoring_job_by_processing_time
UNION ALL
SELECT 'previous', * FROM $monitoring_job
