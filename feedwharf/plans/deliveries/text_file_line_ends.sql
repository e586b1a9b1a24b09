SELECT
    file_id,
    file_name,
    len(list_filter(ends, lambda each_end: each_end = chr(10)))::INTEGER AS n_lf,
    len(list_filter(ends, lambda each_end: len(each_end) = 2))::INTEGER AS n_crlf,
    len(list_filter(ends, lambda each_end: each_end = chr(13)))::INTEGER AS n_cr,
    regexp_matches(body, '[^\r\n]\z') AS ends_mid_line
FROM (SELECT *, regexp_extract_all(body, '\r\n|\r|\n') AS ends FROM text_files)
