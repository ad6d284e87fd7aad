"""Reading the fleet extracts and writing reports."""
