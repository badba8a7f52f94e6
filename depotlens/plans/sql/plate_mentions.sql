-- Plates named in outbound document notes after normalising both sides.
WITH plates AS (
    SELECT regexp_replace(upper(plate), '[^A-Z0-9]', '', 'g') AS p, min(kind) AS kind
    FROM vehicles GROUP BY 1 HAVING length(p) > 0
), docs AS (
    SELECT doc_type, doc_id, store_id, regexp_replace(upper(notes), '[^A-Z0-9]', '', 'g') AS n
    FROM outbound_documents WHERE notes IS NOT NULL
)
SELECT DISTINCT d.doc_type, d.doc_id, d.store_id, p.p AS plate, p.kind
FROM docs d JOIN plates p ON contains(d.n, p.p)
