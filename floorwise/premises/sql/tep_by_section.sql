-- uses: tep_floors_and_areas, tep_flat_counts, tep_built_in_rooms, tep_common_rooms
SELECT calc_id, section_no,
       m[1] AS measure_1, m[2] AS measure_2, m[3] AS measure_3, m[4] AS measure_4,
       m[5] AS measure_5, m[6] AS measure_6, m[7] AS measure_7, m[8] AS measure_8,
       m[9] AS measure_9, m[10] AS measure_10, m[11] AS measure_11, m[12] AS measure_12,
       m[13] AS measure_13, m[14] AS measure_14, m[15] AS measure_15, m[16] AS measure_16,
       m[17] AS measure_17, m[18] AS measure_18, m[19] AS measure_19, m[20] AS measure_20,
       m[21] AS measure_21, m[22] AS measure_22, m[23] AS measure_23, m[24] AS measure_24,
       m[25] AS measure_25, m[26] AS measure_26, m[27] AS measure_27, m[28] AS measure_28,
       m[29] AS measure_29, m[30] AS measure_30, m[31] AS measure_31, m[32] AS measure_32,
       m[33] AS measure_33, m[34] AS measure_34, m[35] AS measure_35, m[36] AS measure_36,
       m[37] AS measure_37, m[38] AS measure_38, m[39] AS measure_39, m[40] AS measure_40,
       m[41] AS measure_41, m[42] AS measure_42, m[43] AS measure_43, m[44] AS measure_44,
       m[45] AS measure_45, m[46] AS measure_46, m[47] AS measure_47, m[48] AS measure_48
FROM (
    SELECT calc_id, section_no, list(amount ORDER BY measure_no) AS m
    FROM (
        SELECT * FROM tep_floors_and_areas
        UNION ALL SELECT * FROM tep_flat_counts
        UNION ALL SELECT * FROM tep_built_in_rooms
        UNION ALL SELECT * FROM tep_common_rooms
    )
    GROUP BY ALL
)
