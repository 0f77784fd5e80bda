"""Labour demand analysis by occupation, based on job adverts and published statistics."""
