SELECT date, tree_id, avg_swp, treatment FROM tree_swp
