"""cohortmap: population reports from person and address registers, on Spark.

Turns a person register, a death register, address and geocode histories and a
postal-code lookup into a report of living people aged 0 to 18 per district,
subdistrict, sex and age, with province, outside-province and grand totals.
"""

__version__ = "0.1.0"
