-- The column "text" as a decimal numeral, also if it is written as an amount; else null.
CASE
    WHEN regexp_full_match(text, '-?\$?([1-9]\d{0,2}(,\d{3})+|\d+)(\.\d+)?')
        THEN translate(text, '$,', '')
    WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN text
END
