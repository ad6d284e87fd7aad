"""The reports and jobs, each a function of a session and the extracts' folder."""
