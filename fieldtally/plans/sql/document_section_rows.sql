-- is: section_rows, employees=document_employees
