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
vocab AS (SELECT DISTINCT word FROM tokens)
SELECT CAST(coalesce(sum((length(word) + length(regexp_replace(word, '[^\x{10000}-\x{10FFFF}]', '', 'g')))), 0) AS BIGINT) AS total_length, count(*) AS n_distinct_words,
  CAST(trunc(sum((length(word) + length(regexp_replace(word, '[^\x{10000}-\x{10FFFF}]', '', 'g')))) / count(*)) AS BIGINT) AS avg_word_length
FROM vocab
