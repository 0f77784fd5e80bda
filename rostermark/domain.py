"""Labels, age thresholds and grouping keys shared across the library."""

# Region label for the national total, which published tables include alongside the regional rows.
NATIONAL = "United Kingdom"
LONDON = "London"

# Occupation categories.
TECH = "Tech"
GREEN_ENERGY = "Green Energy"
HEALTHCARE = "Healthcare"
CORPORATE = "Corporate"
CATEGORIES = (TECH, GREEN_ENERGY, HEALTHCARE, CORPORATE)

# Minimum ages at which an employee needs a successor, may retire within five years,
# and is rated a high retirement risk by HR, respectively.
SUCCESSION_AGE = 50
RETIREMENT_AGE = 55
HIGH_RISK_AGE = 58

NO_SUCCESSOR = "No Successor"

# A market is an occupation in a region; a role is a job title within an occupation.
MARKET_KEYS = ["soc_code", "region"]
ROLE_KEYS = ["soc_code", "job_title"]
ROLE_REGION_KEYS = ["soc_code", "job_title", "region"]
