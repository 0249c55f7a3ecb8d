"""Runnable reports and scheduled jobs: read a folder of tables, run, write, return."""
