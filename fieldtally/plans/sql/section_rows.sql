-- uses: section_labels
SELECT *
FROM sectioned_waterfall JOIN section_labels USING (tenant_id, rbm_name)
WHERE designation <> 'sm'
