"""Transform the operational tables into one labelled row per order."""
