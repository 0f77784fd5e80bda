"""Models trained on roster and advert data."""
