"""DataFrame -> DataFrame operators: cleaning, keys, silver, star schema, KPIs and reports."""
