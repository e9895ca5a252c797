"""Feed contracts, scans of landed feeds and CSV files, and the table store."""
