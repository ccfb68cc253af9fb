-- uses: repaired_nodes
SELECT tenant_id, emp_id, r.name, r.designation, r.abm_name, r.rbm_name, r.sm_name,
       r.abm_name <> n.abm_name AS abm_repaired, r.rbm_name <> n.rbm_name AS rbm_repaired
FROM repaired_nodes r JOIN nodes n USING (tenant_id, emp_id)
