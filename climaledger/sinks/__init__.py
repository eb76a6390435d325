"""Writers for published datasets."""
