"""Feature engineering for users, businesses and user-business pairs."""
