WITH docs AS (
  SELECT CASE WHEN text IS NULL THEN []::VARCHAR[]
              WHEN text = '' THEN ['']
              WHEN rtrim(text, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(text, ' '), ' ') END AS toks
  FROM corpus_lines
), pairs AS (
  SELECT toks[i] AS first_word, toks[i + 1] AS second_word FROM (SELECT toks, unnest(range(1, len(toks))) AS i FROM docs)
), counts AS (
  SELECT first_word, second_word, count(*) AS n FROM pairs GROUP BY ALL
)
SELECT first_word, second_word, n,
       n::DOUBLE * (SELECT count(*) FROM pairs)
         / (sum(n) OVER (PARTITION BY first_word)::DOUBLE * sum(n) OVER (PARTITION BY second_word)::DOUBLE) AS lift
FROM counts
