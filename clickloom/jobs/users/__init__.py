"""User jobs: profiles of registered users and behaviour-based audiences."""
