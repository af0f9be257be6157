"""Read-only reports for previewing or verifying the effects of cleaning and load jobs."""
