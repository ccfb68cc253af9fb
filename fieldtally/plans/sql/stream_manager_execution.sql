-- uses: manager_rollup
SELECT * EXCLUDE (abm_name, rbm_name, sm_name) FROM manager_rollup WHERE designation <> 'mr'
