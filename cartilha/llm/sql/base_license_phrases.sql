WITH worded AS (
  SELECT doc_id, regexp_extract_all(text, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM ${llm.lowered_texts}
), places AS (
  SELECT doc_id, i - 1 AS place, CASE
    WHEN word = 'mit' AND lead(word) OVER w = 'license' THEN 'mit'
    WHEN word = 'apache' AND lead(word) OVER w = 'license' THEN 'apache'
    WHEN word = 'general' AND lead(word) OVER w = 'public' AND lead(word, 2) OVER w = 'license' THEN 'gpl'
  END AS label
  FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM worded)
  WINDOW w AS (PARTITION BY doc_id ORDER BY i)
), found AS (
  SELECT doc_id, count(*) AS n_base, min(place) AS first_word, max(place) AS last_word,
         string_agg(DISTINCT label, ',' ORDER BY label) AS base_labels
  FROM places WHERE label IS NOT NULL GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_base, 0) AS n_base, first_word, last_word,
       coalesce(base_labels, '') AS base_labels
FROM worded LEFT JOIN found USING (doc_id)
