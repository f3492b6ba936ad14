"""Static business codes and reference data."""

# Display names of the codes in the price list.
COFFEE_NAMES = {"Ara": "Arabica", "Rob": "Robusta", "Lib": "Liberica", "Exc": "Excelsa"}
ROAST_NAMES = {"L": "Light", "M": "Medium", "D": "Dark"}

# Coffee types supported by the models. A type's index is its numeric code.
COFFEE_CLASSES = ("Rob", "Exc", "Lib", "Ara")

# Shipping destinations as (country, region, continent), in key order.
LOCATIONS = (
    ("United States", "North America", "Americas"),
    ("Ireland", "Northern Europe", "Europe"),
    ("United Kingdom", "Northern Europe", "Europe"),
)

# Sentinel value that the shop system writes for an order without an email address.
NO_EMAIL = "0"

# Default for an unknown loyalty status.
NO_LOYALTY_CARD = "No"
