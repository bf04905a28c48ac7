"""End-to-end jobs: from the delivered tables to catalogs, price lists and reports."""
