-- The rows of raw_lines with is_record, is_object, is_standard and the list of their fields.
-- DuckDB's JSON reader takes no single quotes, so the grammar of a flat object is spelt out.
WITH matched AS (
    SELECT
        *,
        '"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*"' AS standard_string,
        '"(?:[^"\\\x00-\x1f]|\\["''\\/bfnrt]|\\u[0-9a-fA-F]{4})*"'
            || '|''(?:[^''\\\x00-\x1f]|\\["''\\/bfnrt]|\\u[0-9a-fA-F]{4})*''' AS any_string,
        '[ \t]*(STRING)[ \t]*:[ \t]*'
            || '(STRING|-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?|true|false|null)[ \t]*' AS pair,
        '[ \t]*\{(?:PAIR(?:,PAIR)*|[ \t]*)\}[ \t]*' AS object,
        coalesce(NOT regexp_full_match(line, '[ \t]*'), false) AS is_record,
        is_record AND regexp_full_match(
            line, object.replace('PAIR', pair).replace('STRING', any_string)
        ) AS is_object,
        is_record AND regexp_full_match(
            line, object.replace('PAIR', pair).replace('STRING', standard_string)
        ) AS is_standard,
        regexp_extract_all(line, pair.replace('STRING', any_string), 1) AS names,
        regexp_extract_all(line, pair.replace('STRING', any_string), 2) AS sent
    FROM raw_lines
),
decoded AS (
    SELECT
        *,
        list_transform(names || sent, lambda token: CASE
            WHEN token[1] NOT IN ('"', '''') THEN token
            WHEN NOT contains(token, '\') THEN token[2:-2]
            -- Requoted as standard JSON, with chr(1) standing in for escaped backslashes meanwhile.
            ELSE ('"' || (token[2:-2]).replace('\\', chr(1)).replace('\''', '''')
                .replace('\"', '"').replace('"', '\"').replace(chr(1), '\\') || '"') ->> '$'
        END) AS texts
    FROM matched
)
SELECT
    * EXCLUDE (standard_string, any_string, pair, object, names, sent, texts),
    list_transform(if(is_object, sent, []), lambda token, i: {
        name: texts[i],
        text: if(token = 'null', NULL, texts[len(names) + i]),
        kind: CASE
            WHEN token = 'null' THEN 'null'
            WHEN token IN ('true', 'false') THEN 'boolean'
            WHEN token[1] IN ('"', '''') THEN 'string'
            WHEN regexp_full_match(token, '-?\d+') THEN 'integer'
            ELSE 'number'
        END
    }) AS fields
FROM decoded
