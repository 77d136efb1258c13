"""Jobs that load data into staging and from there into the fact table."""
