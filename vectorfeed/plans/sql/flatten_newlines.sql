-- Stored text and the embedder input (each line feed turned into one space), per distinct id.
SELECT DISTINCT id, text, replace(text, chr(10), ' ') AS model_input
FROM embedded_texts
