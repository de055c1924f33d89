"""Recipe-driven jobs that compose operators into pipelines for the pear and orange studies."""
