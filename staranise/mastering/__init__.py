"""Master data management: entity resolution and clustering of related records."""
