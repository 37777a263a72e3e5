"""Reading raw exports, landing and ingesting CSV files, publishing and materialising tables."""
