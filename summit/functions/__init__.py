"""Column functions: row renderings (delimited, labelled, JSON) and ordering values."""
