"""End-to-end jobs that validate their arguments, write tables and report their results."""
