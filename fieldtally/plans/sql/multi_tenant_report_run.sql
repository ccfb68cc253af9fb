-- uses: document_waterfalls
SELECT * EXCLUDE (policy, abm_name, sm_name) FROM document_waterfalls WHERE policy = 'per_rep'
