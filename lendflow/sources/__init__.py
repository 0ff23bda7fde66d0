"""Readers and writers: delivered files, workbooks, JDBC and table storage."""
