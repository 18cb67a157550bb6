"""Word counts over files and streams."""
