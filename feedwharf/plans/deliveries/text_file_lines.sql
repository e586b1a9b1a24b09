SELECT unnest(if(pieces[-1] = '', pieces[:-2], pieces)) AS value
FROM (SELECT regexp_split_to_array(body, '\r\n|\r|\n') AS pieces FROM text_files)
