-- uses: current_premise_calcs, tep_floors_and_areas, tep_flat_counts, tep_built_in_rooms, tep_common_rooms
WITH by_section AS (
    SELECT * FROM tep_floors_and_areas
    UNION ALL SELECT * FROM tep_flat_counts
    UNION ALL SELECT * FROM tep_built_in_rooms
    UNION ALL SELECT * FROM tep_common_rooms
), captions AS (
    SELECT unnest(range(1, 49))::INT AS measure_no, unnest([
        'Footprint', 'Storeys', 'Floors', 'Floors below ground', 'Flats',
        '1-room flats and studios', 'Flats of type 1С', 'Flats of type С', 'Flats of type 1СП',
        'Flats of type 1СД', '2-room flats', 'Flats of type 2С', 'Flats of type 2СД',
        'Flats of type 2СП', '3-room flats', 'Flats of type 3С', 'Flats of type 3СД',
        'Flats of type 3СП', '4-room flats', 'Flats of type 4С', 'Flats of type 4СД',
        'Flats of type 4СП', 'Living area of flats', 'Area of flats without summer rooms',
        'Area of flats, summer rooms weighted', 'Area of flats, summer rooms in full',
        'Retail units', 'Units of the management company', 'Storage rooms',
        'Storage rooms in the house', 'Storage rooms in the car park', 'Bicycle rooms',
        'Parking spaces', 'Area of retail units', 'Area of units of the management company',
        'Area of storage rooms', 'Area of storage rooms in the house',
        'Area of storage rooms in the car park', 'Area of bicycle rooms', 'Area of parking spaces',
        'Common rooms in the house', 'Common rooms in the car park', 'Parking halls and ramps',
        'Area of common rooms in the house', 'Area of common rooms in the car park',
        'Area of parking halls and ramps', 'Technical rooms', 'Area of technical rooms'
    ]) AS label
)
SELECT construction_object_id, stage, is_total, section_no, measure_no, label, amount
FROM (
    SELECT false AS is_total, * FROM by_section
    UNION ALL
    SELECT true, calc_id, 'Итого по объекту', measure_no, coalesce(sum(amount), 0)
    FROM by_section GROUP BY calc_id, measure_no
)
JOIN current_premise_calcs USING (calc_id)
JOIN captions USING (measure_no)
