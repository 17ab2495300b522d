"""Writers: the raw document store, the formatted CSV area and the warehouse table."""
