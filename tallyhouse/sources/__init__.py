"""Input schemas and readers, including the source's JSON pages and the manually maintained mapping files."""
