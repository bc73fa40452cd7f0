SELECT page_key, html FROM {{read_page_lines}} WHERE problem IS NULL
