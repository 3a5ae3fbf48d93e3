"""Writers for tables, table sets, databases and plain files."""
