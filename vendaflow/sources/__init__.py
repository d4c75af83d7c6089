"""Readers: project tables, upload queue payloads and relational scans."""
