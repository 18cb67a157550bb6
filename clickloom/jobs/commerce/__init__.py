"""Shopping sessions, page conversion, popular categories and products."""
