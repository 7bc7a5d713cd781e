"""Column expressions shared by the tables, reports and analytics."""
