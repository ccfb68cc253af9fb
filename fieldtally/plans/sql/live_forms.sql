SELECT row_number() OVER () AS form_no, *,
       CASE WHEN json_valid(prescriptions) THEN json_type(prescriptions) = 'OBJECT' ELSE false END
           AS is_object
FROM rx
WHERE is_deleted = 0
