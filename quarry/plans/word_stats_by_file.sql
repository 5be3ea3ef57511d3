WITH docs AS (
  SELECT line_id AS doc_id, source_file, text,
         CASE WHEN text IS NULL THEN []::VARCHAR[]
              WHEN text = '' THEN ['']
              WHEN rtrim(text, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(text, ' '), ' ') END AS toks
  FROM corpus_lines
), tokens AS (
  SELECT doc_id, source_file, unnest(range(len(toks))) AS position, unnest(toks) AS word FROM docs
),
vocab AS (SELECT DISTINCT source_file, word FROM tokens),
vs AS (SELECT source_file, count(*) AS n_distinct_words, CAST(sum((length(word) + length(regexp_replace(word, '[^\x{10000}-\x{10FFFF}]', '', 'g')))) AS BIGINT) AS total_length FROM vocab GROUP BY 1),
ds AS (SELECT source_file, count(*) AS n_documents, CAST(sum(len(toks)) AS BIGINT) AS n_tokens FROM docs GROUP BY 1)
SELECT ds.source_file, ds.n_documents, ds.n_tokens, coalesce(vs.n_distinct_words, 0) AS n_distinct_words,
  coalesce(vs.total_length, 0) AS total_length,
  CASE WHEN vs.n_distinct_words > 0 THEN CAST(trunc(vs.total_length / vs.n_distinct_words) AS BIGINT) END AS avg_word_length
FROM ds LEFT JOIN vs USING (source_file)
