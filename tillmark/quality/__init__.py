"""Raw data cleaning and validation checks that identify rows that would fail a load."""
