-- uses: premise_parts
SELECT DISTINCT calc_id, section_no FROM premise_parts WHERE section_no IS NOT NULL
