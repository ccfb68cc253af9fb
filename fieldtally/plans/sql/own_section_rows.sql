-- is: section_rows, sectioned_waterfall=own_waterfalls
