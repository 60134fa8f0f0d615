-- Answer text of each distinct response: its chunks' content in line then choice order.
WITH responses AS (
    SELECT DISTINCT ON (query_id, attempt) query_id, attempt, status, body, error FROM completions
), lines AS (
    SELECT query_id, attempt,
        CAST(generate_subscripts(string_split_regex(body, '\r\n|\r|\n'), 1) - 1 AS INTEGER) AS line_no,
        unnest(string_split_regex(body, '\r\n|\r|\n')) AS line
    FROM responses WHERE body IS NOT NULL
), events AS (
    SELECT query_id, attempt, line_no,
        CASE WHEN starts_with(line, 'data: ') THEN substr(line, 7) ELSE line END AS doc
    FROM lines
), usable AS (
    SELECT * FROM events
    WHERE doc <> '' AND json_valid(doc) AND json_type(doc) = 'OBJECT' AND json_type(doc, '$.choices') = 'ARRAY'
), choices AS (
    SELECT query_id, attempt, line_no,
        CAST(generate_subscripts(json_extract(doc, '$.choices[*]'), 1) - 1 AS INTEGER) AS choice_no,
        unnest(json_extract(doc, '$.choices[*]')) AS choice
    FROM usable
), chunks AS (
    SELECT query_id, attempt, line_no, choice_no,
        CASE WHEN json_type(choice, '$.delta.content') = 'VARCHAR'
             THEN json_extract_string(choice, '$.delta.content') ELSE '' END AS content
    FROM choices
)
SELECT r.query_id, r.attempt,
    coalesce((SELECT string_agg(c.content, '' ORDER BY c.line_no, c.choice_no) FROM chunks c
              WHERE c.query_id = r.query_id AND c.attempt = r.attempt), '') AS answer,
    r.status, r.error
FROM responses r
