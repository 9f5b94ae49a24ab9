"""Summaries of cohorts, outcomes and schools for admissions and advising."""
