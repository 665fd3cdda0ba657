SELECT vec_id, CAST(embedding AS DOUBLE[]) AS embedding, label
FROM embeddings
WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
