"""Reports over published tenders: change history, market metrics and record linkage."""
