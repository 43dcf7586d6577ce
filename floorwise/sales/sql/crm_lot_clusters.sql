-- uses: crm_lots, model_lots
WITH RECURSIVE pairs AS (
    SELECT c.construction_object_id, c.code, m.model_no
    FROM crm_lots c JOIN model_lots m ON m.construction_object_id = c.construction_object_id
     AND (c.crm_no = m.model_no
          OR (c.lot_kind = m.lot_kind AND c.section_int = m.section_int
              AND c.floor_no = m.floor_no AND c.flat_index = m.flat_index))
), links(construction_object_id, at_side, at_ref, to_side, to_ref) AS (
    SELECT construction_object_id, 'crm', code, 'model', model_no FROM pairs
    UNION ALL
    SELECT construction_object_id, 'model', model_no, 'crm', code FROM pairs
), nodes(construction_object_id, side, lot_ref) AS (
    SELECT DISTINCT construction_object_id, 'crm', code FROM crm_lots
    UNION ALL
    SELECT construction_object_id, 'model', model_no FROM model_lots
), reach AS (
    SELECT *, side AS at_side, lot_ref AS at_ref FROM nodes
    UNION
    SELECT construction_object_id, side, lot_ref, to_side, to_ref
    FROM reach JOIN links USING (construction_object_id, at_side, at_ref)
)
SELECT construction_object_id, side, lot_ref,
       min(at_ref) FILTER (at_side = 'model') AS first_model_no,
       count(*) FILTER (at_side = 'crm') AS crm_nodes,
       count(*) FILTER (at_side = 'model') AS model_nodes
FROM reach
GROUP BY ALL
