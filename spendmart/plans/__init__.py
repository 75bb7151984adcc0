"""End-to-end jobs for a scheduler to run: warehouse refresh, audit and publishing."""
