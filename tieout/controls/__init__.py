"""Data quality checks for the inputs and transformations of the financial close."""
