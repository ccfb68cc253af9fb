-- is: report_sizes, employees=document_employees
