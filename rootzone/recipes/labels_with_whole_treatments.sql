-- Labels whose treatment was typed as "3.0" would otherwise never meet their probes' "3".
SELECT date, tree_id, avg_swp, substring_index(treatment, '.', 1) AS treatment
FROM tree_swp
