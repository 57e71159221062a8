"""People data: converting the JSON export and merging updates into the people table."""
