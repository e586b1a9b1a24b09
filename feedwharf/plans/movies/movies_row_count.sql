SELECT count(*) AS n_rows FROM movie_lines WHERE NOT regexp_full_match(line, '[ \t]*')
