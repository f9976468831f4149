"""Jobs over the input tables, each taking a session and the data folder."""
