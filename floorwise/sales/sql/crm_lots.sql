-- uses: crm_numbers
SELECT construction_object_id, row_no, code,
       CASE WHEN lot_name LIKE '%-_%' THEN lot_name[instr(lot_name, '-') + 1:] END AS crm_no,
       room_kind AS lot_kind,
       (SELECT whole FROM crm_numbers WHERE cell = e.section_int) AS section_int,
       (SELECT whole FROM crm_numbers WHERE cell = e.floor_no) AS floor_no,
       (SELECT whole FROM crm_numbers WHERE cell = e.flat_index) AS flat_index,
       (SELECT whole FROM crm_numbers WHERE cell = e.rooms) AS rooms,
       (SELECT number FROM crm_numbers WHERE cell = e.total_area) AS total_area,
       (SELECT number FROM crm_numbers WHERE cell = e.area_no_balcony) AS area_no_balcony,
       (SELECT number FROM crm_numbers WHERE cell = e.balcony_area) AS balcony_area,
       (SELECT number FROM crm_numbers WHERE cell = e.loggia_area) AS loggia_area,
       (SELECT number FROM crm_numbers WHERE cell = e.terrace_area) AS terrace_area,
       sale_type, flat_type
FROM crm_export e
WHERE row_no <> 0 AND code IS NOT NULL
