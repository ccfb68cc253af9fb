-- is: all_waterfalls, employees=document_employees
