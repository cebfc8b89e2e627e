"""Building blocks beyond single column expressions."""
