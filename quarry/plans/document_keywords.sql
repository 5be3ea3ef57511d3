WITH docs AS (
  SELECT line_id AS doc_id,
         CASE WHEN text IS NULL THEN []::VARCHAR[]
              WHEN text = '' THEN ['']
              WHEN rtrim(text, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(text, ' '), ' ') END AS toks
  FROM corpus_lines
), counts AS (
  SELECT doc_id, word, count(*) AS n FROM (SELECT doc_id, unnest(toks) AS word FROM docs) GROUP BY ALL
), scored AS (
  SELECT doc_id, word, n,
         round(n * ln((SELECT count(*) FROM docs)::DOUBLE / count(*) OVER (PARTITION BY word)), 6) AS score
  FROM counts
)
SELECT doc_id, CAST(row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, word) AS INTEGER) AS rank, word, n, score
FROM scored
QUALIFY rank <= 10
