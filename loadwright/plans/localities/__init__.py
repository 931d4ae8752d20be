"""Load the localities table from a places API and validate users against it."""
