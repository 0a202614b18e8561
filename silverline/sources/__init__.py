"""Reading raw tables and landed files, and writing outputs."""
