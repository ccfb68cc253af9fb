-- is: section_rows, counted_tests=early_counted_tests
