"""Source schemas, readers for the operational tables, and the warehouse store."""
