"""Column expressions shared by every job: time parsing and signature matching."""
