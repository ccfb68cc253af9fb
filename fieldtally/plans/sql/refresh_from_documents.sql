-- is: refresh_log, tenant_config=refresh_config, roster_files=refresh_files, employees=document_employees
