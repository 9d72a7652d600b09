"""Models trained on the catalogue to impute or correct its data."""
