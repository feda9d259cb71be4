WITH a AS (SELECT source_id, [cell_group1_voltage, cell_group2_voltage, cell_group3_voltage, cell_group4_voltage, cell_group5_voltage, cell_group6_voltage, cell_group7_voltage, cell_group8_voltage, cell_group9_voltage, cell_group10_voltage, cell_group11_voltage, cell_group12_voltage, cell_group13_voltage, cell_group14_voltage, cell_group15_voltage, cell_group16_voltage, cell_group17_voltage, cell_group18_voltage, cell_group19_voltage, cell_group20_voltage, cell_group21_voltage, cell_group22_voltage, cell_group23_voltage, cell_group24_voltage, cell_group25_voltage, cell_group26_voltage, cell_group27_voltage, cell_group28_voltage, cell_group29_voltage, cell_group30_voltage, cell_group31_voltage] AS cells FROM {accepted_frames}),
g AS (SELECT source_id, cells, list_min(cells) AS lo, list_max(cells) - list_min(cells) AS spread
      FROM a WHERE len(list_filter(cells, lambda x: x IS NOT NULL)) >= 2),
s AS (SELECT source_id, count(*) AS checked, count(*) FILTER (WHERE spread > 0.1) AS imbalanced, max(spread) AS max_spread
      FROM g GROUP BY source_id),
w AS (SELECT source_id, i, count(*) AS n
      FROM g, range(1, 32) r(i) WHERE spread > 0.1 AND cells[i] = lo GROUP BY source_id, i),
b AS (SELECT source_id, arg_max(i, (n, -i)) AS weakest FROM w GROUP BY source_id)
SELECT s.source_id, s.checked, s.imbalanced, s.max_spread, CAST(b.weakest AS INT) AS weakest_cell
FROM s LEFT JOIN b ON b.source_id = s.source_id
