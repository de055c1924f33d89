SELECT tree_id, plot_id FROM trees
