"""Readers and writers: workbooks, extracts, staging, the warehouse and report files."""
