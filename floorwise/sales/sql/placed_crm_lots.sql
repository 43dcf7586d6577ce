-- uses: crm_lots
SELECT *, to_json((construction_object_id, lot_kind, section_int, floor_no, flat_index)) AS place
FROM crm_lots
