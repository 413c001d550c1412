"""Plans for loading the record tables into a store and exporting loans from it."""
