"""Reading and writing tables, CSV files, sale messages and search documents."""
