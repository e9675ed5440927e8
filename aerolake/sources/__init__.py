"""Table schemas and the two stores: the landing zone and the versioned warehouse."""
