-- uses: waterfall_per_rep, waterfall_reconciled, waterfall_per_area, waterfall_area_worker
SELECT *, 'per_rep' AS policy FROM waterfall_per_rep
UNION ALL SELECT *, 'per_rep_reconciled' FROM waterfall_reconciled
UNION ALL SELECT *, 'per_area' FROM waterfall_per_area
UNION ALL SELECT *, 'area_worker' FROM waterfall_area_worker
