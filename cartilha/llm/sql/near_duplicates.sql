WITH RECURSIVE words AS (
  SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS i, len(words) AS n_words
  FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM ${llm.lowered_texts})
), shingles AS MATERIALIZED (
  SELECT DISTINCT doc_id,
         string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
  FROM words QUALIFY i <= greatest(n_words - 4, 1)
), sizes AS (
  SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id
), links AS MATERIALIZED (
  SELECT one, other
  FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
  JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
  WHERE 100 * common >= 75 * (a.size + b.size - common)
), reached(doc_id, target) AS (
  SELECT doc_id, doc_id FROM documents
  UNION
  SELECT doc_id, other FROM reached JOIN links ON target = one
)
SELECT doc_id, coalesce(min(size), 0) AS n_shingles, min(target) AS component_id, min(target) = doc_id AS kept
FROM reached LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id
