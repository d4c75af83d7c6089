"""End-to-end jobs: each reads the project tables from a folder and returns a
DataFrame (sink jobs return what they wrote, read back)."""
