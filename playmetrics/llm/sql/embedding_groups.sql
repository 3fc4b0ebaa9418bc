WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS node, vec_id, embedding::DOUBLE[] AS vector FROM embeddings
), usable AS MATERIALIZED (
    FROM numbered
    WHERE len([x FOR x IN vector IF isfinite(x)]) = len(vector) AND len([x FOR x IN vector IF x <> 0]) > 0
), links AS MATERIALIZED (
    SELECT a.node, b.node AS partner
    FROM usable a JOIN usable b ON a.node <> b.node
    WHERE CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) >= 0.95 END
), reached AS (
    SELECT node, vec_id FROM numbered
    UNION
    SELECT partner, vec_id FROM reached JOIN links USING (node)
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.node = numbered.node) AS n_links, component_id,
       vec_id IS NOT DISTINCT FROM component_id AS kept
FROM numbered JOIN (SELECT node, min(vec_id) AS component_id FROM reached GROUP BY node) USING (node)
