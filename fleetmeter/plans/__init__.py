"""Jobs: each composes operators over the stored tables and returns a DataFrame."""
