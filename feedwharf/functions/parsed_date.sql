-- The day that all of the column "text" names in the column "pattern", else null.
CAST(CASE
    WHEN contains(text, '0000') THEN NULL
    WHEN pattern = 'yyyy-MM-dd' AND regexp_full_match(text, '\d{4}-\d\d-\d\d')
        THEN try_strptime(text, '%Y-%m-%d')
    WHEN pattern = 'dd-MM-yyyy' AND regexp_full_match(text, '\d\d-\d\d-\d{4}')
        THEN try_strptime(text, '%d-%m-%Y')
    WHEN pattern = 'MMM d yyyy' AND regexp_full_match(text, '[A-Za-z]{3} \d\d? \d{4}')
        THEN try_strptime(text, '%b %d %Y')
    WHEN pattern = 'd-MMM-yy' AND regexp_full_match(text, '\d\d?-[A-Za-z]{3}-\d\d')
        OR pattern = 'dd MMM yy' AND regexp_full_match(text, '\d\d [A-Za-z]{3} \d\d')
        THEN try_strptime(
            replace(text[:-3], ' ', '-') || if(text[-2:] <= '30', '20', '19') || text[-2:],
            '%d-%b-%Y'
        )
END AS DATE)
