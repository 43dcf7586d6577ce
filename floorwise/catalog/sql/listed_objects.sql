SELECT * FROM object_sheet
WHERE construction_object_id IS NOT NULL AND object_name IS NOT NULL AND stage IS NOT NULL
