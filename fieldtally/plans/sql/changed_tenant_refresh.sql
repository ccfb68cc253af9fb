-- is: refresh_from_documents, registry=refresh_registry, user_tests=refresh_user_tests, rx=refresh_rx
