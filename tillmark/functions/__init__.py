"""Column expressions and calendar arithmetic shared by every job."""
