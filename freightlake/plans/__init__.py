"""Jobs: each composes operators over a folder of source tables or a lake layer."""
