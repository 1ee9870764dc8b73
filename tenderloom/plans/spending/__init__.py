"""Reports over the purchasing tables: agreements, payments and quotes."""
