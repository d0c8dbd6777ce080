"""Readers of the landing data and writers of the job tables."""
