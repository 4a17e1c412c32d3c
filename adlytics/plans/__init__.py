"""End-to-end jobs, each taking a session and a folder of tables."""
