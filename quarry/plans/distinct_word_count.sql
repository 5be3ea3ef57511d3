WITH docs AS (
  SELECT line_id AS doc_id, source_file, text,
         CASE WHEN text IS NULL THEN []::VARCHAR[]
              WHEN text = '' THEN ['']
              WHEN rtrim(text, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(text, ' '), ' ') END AS toks
  FROM corpus_lines
), tokens AS (
  SELECT doc_id, source_file, unnest(range(len(toks))) AS position, unnest(toks) AS word FROM docs
)
SELECT count(DISTINCT word) AS n_distinct_words FROM tokens
