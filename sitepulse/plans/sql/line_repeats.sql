-- Lines that occur at least twice, with the documents that hold them and all occurrences.
WITH cut AS (
  SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM documents WHERE text IS NOT NULL
), lines AS (
  SELECT doc_id, rtrim(line, chr(13)) AS line FROM cut
)
SELECT line, count(DISTINCT doc_id) AS n_docs, count(*) AS n_lines
FROM lines WHERE trim(line, ' ' || chr(9)) <> ''
GROUP BY line HAVING count(*) > 1
