WITH a AS (SELECT seq, source_id, "timestamp", [cell_group1_voltage, cell_group2_voltage, cell_group3_voltage, cell_group4_voltage, cell_group5_voltage, cell_group6_voltage, cell_group7_voltage, cell_group8_voltage, cell_group9_voltage, cell_group10_voltage, cell_group11_voltage, cell_group12_voltage, cell_group13_voltage, cell_group14_voltage, cell_group15_voltage, cell_group16_voltage, cell_group17_voltage, cell_group18_voltage, cell_group19_voltage, cell_group20_voltage, cell_group21_voltage, cell_group22_voltage, cell_group23_voltage, cell_group24_voltage, cell_group25_voltage, cell_group26_voltage, cell_group27_voltage, cell_group28_voltage, cell_group29_voltage, cell_group30_voltage, cell_group31_voltage] AS cells FROM {accepted_frames})
SELECT seq, source_id, "timestamp", cells, CAST(len(list_filter(cells, lambda x: x IS NOT NULL)) AS INT) AS n_cells,
       list_min(cells) AS cell_min, list_max(cells) AS cell_max, list_max(cells) - list_min(cells) AS cell_spread
FROM a WHERE len(list_filter(cells, lambda x: x IS NOT NULL)) > 0
