SELECT unnest([1, 2, 3]) AS run_no, unnest(['2025-06-08', '2025-07-08', 'infinity']::TIMESTAMP[]) AS cut
