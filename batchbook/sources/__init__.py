"""Reading input tables and uploaded files; writing scratch and published tables."""
