-- is: table_sizes, employees=document_employees
