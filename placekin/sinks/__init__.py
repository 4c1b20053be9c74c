"""Writers for result tables, databases and exported files."""
