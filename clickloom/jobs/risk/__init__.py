"""Detection of account attacks and suspicious users."""
