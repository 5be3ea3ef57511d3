SELECT line_id AS doc_id, source_file, line_no, coalesce(text, '') AS text FROM corpus_lines
