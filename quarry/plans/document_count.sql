SELECT count(*) AS n_documents FROM corpus_lines
