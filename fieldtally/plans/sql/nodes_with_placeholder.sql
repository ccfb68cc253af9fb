-- uses: missing_managers
-- Takes the place of `nodes` under the reconciled policy.
SELECT *, false AS is_synthetic, 2 AS rep_quota FROM hierarchy_nodes
UNION ALL
SELECT tenant_id, '', name, designation, name, name, name, '', '', '',
       list_position(['mr', 'abm', 'rbm', 'sm'], designation), 0, true, 2
FROM missing_managers
WHERE gets_placeholder
