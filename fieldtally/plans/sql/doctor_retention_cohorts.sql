-- uses: valid_tests
WITH visits AS (
    SELECT tenant_id, doctor_id, camp_day,
           date_trunc('month', min(camp_day) OVER (PARTITION BY tenant_id, doctor_id))::DATE
               AS cohort_month
    FROM valid_tests
    WHERE doctor_id IS NOT NULL
), cohorts AS (
    SELECT tenant_id, cohort_month, count(DISTINCT doctor_id) AS cohort_size FROM visits GROUP BY ALL
)
SELECT tenant_id, cohort_month, date_diff('month', cohort_month, camp_day)::INTEGER AS months_since,
       count(DISTINCT doctor_id) AS active_doctors, cohort_size,
       count(DISTINCT doctor_id) / cohort_size AS retention
FROM visits JOIN cohorts USING (tenant_id, cohort_month)
GROUP BY tenant_id, cohort_month, months_since, cohort_size
