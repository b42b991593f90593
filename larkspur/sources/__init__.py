"""Reading landed feeds, CSV files and weather payloads; writing tables."""
