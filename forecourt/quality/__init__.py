"""Data quality checks for raw sales and the star schema, and previews of a load's impact."""
