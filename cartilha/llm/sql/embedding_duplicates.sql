WITH RECURSIVE vectors AS MATERIALIZED (
  SELECT * FROM ${llm.finite_embeddings} WHERE len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS MATERIALIZED (
  SELECT a.vec_id AS one, b.vec_id AS other
  FROM vectors a JOIN vectors b ON a.label = b.label AND a.vec_id <> b.vec_id
  WHERE list_cosine_similarity(a.embedding, b.embedding) >= 0.93
), reached(vec_id, target) AS (
  SELECT vec_id, vec_id FROM embeddings
  UNION
  SELECT vec_id, other FROM reached JOIN links ON target = one
)
SELECT vec_id, (SELECT count(*) FROM links WHERE one = vec_id) AS n_links, min(target) AS component_id,
       min(target) = vec_id AS kept
FROM reached
GROUP BY vec_id
