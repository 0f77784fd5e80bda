"""Compare internal pay with published medians, adverts and regional wages."""
