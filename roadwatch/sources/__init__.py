"""Reading report tables and landed text, and writing report outputs."""
