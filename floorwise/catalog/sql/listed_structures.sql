SELECT row_no, sk_name,
       [trim(piece, ' ') FOR piece IN string_split(sum_params, ';')] AS sum_titles,
       [trim(piece, ' ') FOR piece IN string_split(group_params, ',')] AS group_titles
FROM structure_sheet
WHERE sk_name IS NOT NULL AND sum_params IS NOT NULL AND group_params IS NOT NULL
