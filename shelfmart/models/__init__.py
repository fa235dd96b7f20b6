"""Statistical models fitted to the stored prices and titles."""
