"""Table readers, declared schemas and the exchange-rate dimension."""
