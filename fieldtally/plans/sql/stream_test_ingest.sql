-- uses: valid_tests
SELECT DISTINCT tenant_id, emp_id, doctor_id, doctor_name, o_id, test_id, camp_ts FROM valid_tests
