"""App marketing channels, ad clicks and click fraud."""
