SELECT tenant_id, test_id, * EXCLUDE (tenant_id, test_id)
FROM user_tests
WHERE test_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY tenant_id, test_id
    ORDER BY synced_ts DESC NULLS LAST, is_deleted DESC NULLS LAST, status_code DESC NULLS LAST,
             camp_ts DESC NULLS LAST, emp_id DESC NULLS LAST, doctor_id DESC NULLS LAST,
             doctor_name DESC NULLS LAST, o_id DESC NULLS LAST
) = 1
